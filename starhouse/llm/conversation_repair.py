"""Repair of conversation structure: the cheapest edits that make the roles take turns again."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
LEGAL_PAIRS = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")

# Where a repaired conversation can stand: nothing yet, after the system's, the user's, the assistant's turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
WANTED = ("user", "user", "assistant", "user")
COMPLETE = (0, 3)

HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1


class Audit(NamedTuple):
    """The last edit of an audit, linked to the audits it extends: 1, 2, 4, ... edits shorter."""

    letter: str
    length: int
    digest: int
    shorter: tuple[Audit, ...]


NO_EDITS = Audit("", 0, 0, ())


def extend(audit: Audit, letter: str) -> Audit:
    """``audit`` with one more edit; the edits before it are shared, not copied."""
    shorter = [audit]
    while len(shorter[-1].shorter) >= len(shorter):
        shorter.append(shorter[-1].shorter[len(shorter) - 1])
    return Audit(letter, audit.length + 1, (audit.digest * HASH_BASE + ord(letter)) % HASH_PRIME, tuple(shorter))


def edits(audit: Audit) -> str:
    """The letters of an audit in order."""
    letters = []
    while audit.length:
        letters.append(audit.letter)
        audit = audit.shorter[0]
    return "".join(reversed(letters))


def _cut(audit: Audit, length: int) -> Audit:
    while audit.length > length:
        audit = audit.shorter[(audit.length - length).bit_length() - 1]
    return audit


def _equal(a: Audit, b: Audit) -> bool:
    """Whether two audits of one length have the same letters; equal hashes are checked letter by letter."""
    if a.digest != b.digest:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.shorter[0], b.shorter[0]
    return True


def comes_first(a: Audit, b: Audit) -> bool:
    """Whether a's letters sort before b's, found at the end of their longest common prefix."""
    length = min(a.length, b.length)
    x, y = _cut(a, length), _cut(b, length)
    if _equal(x, y):
        return a.length < b.length
    for step in range(length.bit_length() - 1, -1, -1):
        if step < len(x.shorter) and not _equal(x.shorter[step], y.shorter[step]):
            x, y = x.shorter[step], y.shorter[step]
    return x.letter < y.letter


def _offer(best: dict, place: int, cost: int, audit: Audit, letter: str) -> bool:
    """Keep the audit for ``place`` if it is cheaper than the one there, or as cheap and first in order."""
    held = best.get(place)
    if held and held[0] < cost:
        return False
    longer = extend(audit, letter)
    if held and held[0] == cost and not comes_first(longer, held[1]):
        return False
    best[place] = cost, longer
    return True


def _with_inserts(best: dict) -> dict:
    changed = True
    while changed:
        changed = False
        for place, (cost, audit) in list(best.items()):
            to = NEXT[place, WANTED[place][0]]
            changed |= _offer(best, to, cost + INSERT_COST, audit, "I")
    return best


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits, one letter each, that turn (role, fault) pairs into a well-formed conversation.

    Well-formed is empty, or an optional system turn and then pairs of user and assistant.
    K keeps a turn, R gives it the role that is due, D deletes it and I inserts an empty
    turn. Blank and duplicate turns must go. A truncated one costs extra where it stays.
    Equal costs go to the edits that sort first.

    The edits before a turn are only extended, and two different audits of equal cost never
    begin with one another, since an insert costs something. So the best audit for each
    place that the conversation can stand at is enough.
    """
    best = _with_inserts({0: (0, NO_EDITS)})
    for role, fault in turns:
        after: dict = {}
        for place, (cost, audit) in best.items():
            _offer(after, place, cost + DELETE_COST, audit, "D")
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED_COST * (fault == "truncated")
            if (place, role[:1]) in NEXT:
                _offer(after, NEXT[place, role[:1]], cost, audit, "K")
            _offer(after, NEXT[place, WANTED[place][0]], cost + REROLE_COST, audit, "R")
        best = _with_inserts(after)
    cost, audit = min((best[p] for p in COMPLETE if p in best), key=lambda found: found[0])
    for place in COMPLETE:
        if place in best and best[place][0] == cost and comes_first(best[place][1], audit):
            audit = best[place][1]
    return cost, edits(audit)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[dict]:
    """The turns (role, text) after the edits of an audit."""
    place, left, repaired = 0, iter(turns), []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter != "K":
            role = WANTED[place]
        repaired.append({"role": role, "text": text})
        place = NEXT[place, role[0]]
    return repaired


def find_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """Each turn's first fault: no text, the role and text of an earlier turn, or no closing mark."""
    seen, faults = set(), []
    for role, text in turns:
        key = blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        said = text.rstrip(SPACES)
        faults.append("blank" if not said else "duplicate" if key in seen
                      else "truncated" if said[-1] not in ".!?" else None)
        seen.add(key)
    return faults


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Faults and repair of one conversation, given its turn numbers and (role, text) in order."""
    faults = find_faults(turns)
    count = Counter(faults)
    initials = [role[:1] for role, _ in turns]
    known = {n for n in numbers if n is not None}
    cost, audit = cheapest_edits([(role, fault) for (role, _), fault in zip(turns, faults, strict=True)])
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0, **{f: count[f] for f in FAULTS},
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:], strict=False)),
            "cost": cost, "audit": audit, "repaired": apply_edits(turns, audit)}


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation is read by turn
    number, null first, equal numbers by role and text; null roles and texts count as empty.
    ``gaps`` counts the numbers missing between the first and the last turn; ``blank``,
    ``duplicate`` and ``truncated`` each turn's first fault; ``illegal`` the neighbours whose
    roles can't follow each other. ``cost``, ``audit`` and ``repaired`` are described at
    ``cheapest_edits``. Repeated rows are duplicates. Rows without a conv_id form a
    conversation of their own. Other columns are ignored.

    ``conversations`` (``conv_id``) names conversations that are reported even without turns,
    with zeros and nothing to repair. A conversation is one training example, so one task
    repairs it whole; memory follows the longest one.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("said", F.lit(False)),
                                allowMissingColumns=True)
    kind = rows.schema["conv_id"].dataType.simpleString()
    result = (f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired array<struct<role:string,text:string>>")
    message = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    longs = ("gaps", *FAULTS, "illegal", "cost")

    def batch_of(done: list[dict], id_type: pa.DataType) -> pa.RecordBatch:
        columns = {"conv_id": id_type, **dict.fromkeys(longs, pa.int64()), "audit": pa.string(), "repaired": message}
        return pa.RecordBatch.from_arrays(
            [pa.array([d[c] for d in done], kind) for c, kind in columns.items()], [*columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, numbers, said, done, size, id_type = None, [], [], [], 0, None
        begun = False
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if begun and row["conv_id"] != open_id:
                    done.append({"conv_id": open_id, **repair(numbers, said)})
                    numbers, said = [], []
                    if size > 1 << 22:
                        yield batch_of(done, id_type)
                        done, size = [], 0
                begun, open_id = True, row["conv_id"]
                if row["said"]:
                    numbers.append(row["turn"])
                    said.append((row["role"], row["text"]))
                    size += len(row["text"]) + 100
        if begun:
            yield batch_of([*done, {"conv_id": open_id, **repair(numbers, said)}], id_type)

    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, result)
