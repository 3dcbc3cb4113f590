"""Secret scans that link the parts of a credential: identifier, secret and endpoint."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.common import materialize, read_table

REACH = 200
MASK = "[secret]"

# Parts that are reported wherever they stand: pattern, the group whose length counts, its least length.
STRONG = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Parts that mean little alone: user names, random-looking strings, addresses of services.
WEAK = {
    "user": (r"""(?i:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]+)""", 1, 3),
    "key": (r"(?<![A-Za-z0-9+/=_-])(?=[a-z+/]*[A-Z0-9])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{20,}={0,2}", 0, 20),
    "endpoint": (r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5}\b", 0, 8),
}
KINDS = [*STRONG, *WEAK]
ROLES = {"access": "identifier", "user": "identifier", "assign": "secret", "hex": "secret", "key": "secret",
         "endpoint": "endpoint"}
# The roles that must stand within reach of a weak part.
NEEDS = {"user": ["secret"], "key": ["identifier"], "endpoint": ["identifier", "secret"]}

PART = "struct<start:int,kind:int,end:int>"


def find_addresses(text: str) -> list[tuple[int, int]]:
    """Start and end of every ``scheme://address``.

    The scheme is read backwards from its colon, so long runs of letters are read once.
    """
    found, at, read = [], text.find("://"), 0
    while at >= 0:
        run = re.match(r"[a-z0-9+.-]*", text[read:at][::-1]).end()
        scheme = text[at - run:at].lstrip("0123456789+.-")
        read = at + 3
        address = re.compile(r"""[^\s"'<>]+""", re.ASCII).match(text, read) if scheme else None
        if address:
            found.append((at - len(scheme), address.end()))
            read = address.end()
        at = text.find("://", read)
    return found


def find_parts(text: str, patterns: dict) -> list[dict]:
    """Every part of a text, by kind; matches whose counted group is too short are dropped."""
    found = []
    for kind, (pattern, group, least) in patterns.items():
        if kind in ("assign", "user") and ":" not in text and "=" not in text:
            continue
        if kind == "endpoint" and ":" not in text:
            continue
        spots = [m.span() for m in re.finditer(pattern, text, re.ASCII) if m.end(group) - m.start(group) >= least]
        if kind == "endpoint":
            spots = _apart(sorted(spots + [a for a in find_addresses(text) if a[1] - a[0] >= least]))
        found += [{"start": a, "kind": KINDS.index(kind), "end": b} for a, b in spots]
    return found


def _apart(spots: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spots without those that begin inside an earlier one."""
    kept, end = [], 0
    for a, b in spots:
        if a >= end:
            kept.append((a, b))
            end = b
    return kept


def _outside(weak: list[dict], strong: list[dict], length: int) -> list[dict]:
    """Weak parts that no strong part touches."""
    if not (weak and strong):
        return weak
    taken = bytearray(length)
    for part in strong:
        taken[part["start"]:part["end"]] = b"1" * (part["end"] - part["start"])
    return [part for part in weak if b"1" not in taken[part["start"]:part["end"]]]


def scan_text(text: str) -> tuple[list[dict], list[dict]]:
    """Strong and weak parts of a text.

    Weak parts are only looked for in texts that hold an identifier or an endpoint, without
    which none of them could be reported, and not where a strong part stands.
    """
    strong = find_parts(text, STRONG)
    weak = find_parts(text, {k: WEAK[k] for k in ("user", "endpoint")})
    if weak or any(p["kind"] == KINDS.index("access") for p in strong):
        weak += find_parts(text, {"key": WEAK["key"]})
    return strong, _outside(weak, strong, len(text))


def mask_text(text: str, parts: list[dict]) -> str:
    """The text with every part, and overlapping ones together, replaced by ``[secret]``."""
    done, at = [], 0
    for part in sorted(parts, key=lambda p: p["start"]):
        if part["start"] >= at:
            done += [text[at:part["start"]], MASK]
        at = max(at, part["end"])
    return "".join(done) + text[at:]


def scan(text: Column, mask: bool = False) -> Column:
    """Arrays ``strong`` and ``weak`` of the parts in a text (code points, end exclusive); null is empty.

    With ``mask`` also ``clean``, the masked text, where the strong parts alone decide on it.
    """

    @F.arrow_udf(f"struct<strong:array<{PART}>,weak:array<{PART}>{',clean:string' if mask else ''}>")
    def parts(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            strong, weak = scan_text(text)
            rows.append({"strong": strong, "weak": weak})
            if mask:
                rows[-1]["clean"] = mask_text(text, strong) if strong and not weak else None
        part = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, pa.struct([("strong", part), ("weak", part), *([("clean", pa.string())] if mask else [])]))

    # So marked, a filter on the parts doesn't make Spark look for them twice.
    return parts.asNondeterministic()(text)


def link_parts(found: DataFrame, reach: int = REACH) -> DataFrame:
    """Weak parts with what they need within ``reach`` characters, as an array ``linked`` per ``text_key``.

    An interval join: a part's scope reaches from ``reach`` before its start to ``reach``
    after its end. Texts are cut into cells of that length; a part lies in every cell that
    it covers, and its scope takes in one more on each side. Parts have a least length, so
    a cell holds few, and no text gives a large group.
    """
    texts = found.where(F.size("weak") > 0).select("text_key", F.array_union("strong", "weak").alias("parts"))
    role = F.element_at(F.array(*[F.lit(ROLES[k]) for k in KINDS]), F.col("part.kind") + 1)
    parts = (texts.select("text_key", F.explode("parts").alias("part")).distinct()
             .withColumn("role", role).withColumn("first", F.floor(F.col("part.start") / reach))
             .withColumn("last", F.floor(F.col("part.end") / reach)))
    weak = (parts.where(F.col("part.kind") >= len(STRONG))
            .withColumn("cell", F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1))))
    other = parts.select("text_key", F.explode(F.sequence("first", "last")).alias("cell"), F.col("role").alias("other_role"),
                         F.col("part.start").alias("other_start"), F.col("part.end").alias("other_end"))
    near = weak.join(other, ["text_key", "cell"]).where(
        (F.col("other_start") - F.col("part.end") <= reach) & (F.col("part.start") - F.col("other_end") <= reach))
    roles = near.groupBy("text_key", "part").agg(F.collect_set("other_role").alias("roles"))
    enough = F.lit(False)
    for kind, needs in NEEDS.items():
        have = F.size(F.array_intersect("roles", F.array(*map(F.lit, needs)))) == len(needs)
        enough = enough | ((F.col("part.kind") == KINDS.index(kind)) & have)
    return roles.where(enough).groupBy("text_key").agg(F.collect_list("part").alias("linked"))


def text_key(text: Column) -> Column:
    """The SHA-256 of a text, which stands for it in joins; null is empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """One row per row of ``docs``: its id, ``text_key`` and ``strong`` and ``linked``, arrays of parts.

    Strong parts are reported wherever they stand, weak ones only where the complementary
    parts of a credential stand within ``reach`` characters. A part is ``start``, ``kind``
    (its place in ``KINDS``) and ``end``. Texts are joined by their SHA-256, so null or
    repeated ids do no harm and copies are linked once. Other columns are not returned.
    """
    found = materialize(docs.select(F.col(id_col), text_key(F.col(text_col)).alias("text_key"),
                                    scan(F.col(text_col)).alias("found")).select(id_col, "text_key", "found.*"), "secrets")
    linked = found.join(link_parts(found, reach), "text_key", "left")
    return linked.select(id_col, "text_key", "strong",
                         F.coalesce("linked", F.array().cast(f"array<{PART}>")).alias("linked"))


def spans(parts: Column) -> Column:
    """Parts as text, ``kind:start:end`` joined by commas, by start and then by kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(parts), lambda p: F.concat_ws(
        ":", F.element_at(names, p["kind"] + 1), p["start"].cast("string"), p["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts per kind and a digest of the strong ones."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def count(kind):
        return F.size(F.filter("strong", lambda p: p["kind"] == KINDS.index(kind))).cast("long")

    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in STRONG],
                        F.sha2(spans(F.col("strong")), 256).alias("base_sha256"),
                        spans(F.concat("strong", "linked")).alias("spans"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rewriting stage: every reported part of a text gives way to ``[secret]``; ``n_chars`` follows.

    All rows stay, those with null or repeated ids too, and so do all other columns,
    whatever their names. Null texts stay null. Overlapping parts are masked as one. Only
    texts with weak parts wait for what is linked in them; all others are masked as they are
    read, and never stored or shuffled.
    """
    def rewritten(clean: Column) -> Column:
        length = F.char_length(clean).cast(docs.schema["n_chars"].dataType)
        row = F.col("row")
        return F.when(clean.isNull(), row).otherwise(row.withField("text", clean).withField("n_chars", length)).alias("row")

    scanned = docs.select(F.struct("*").alias("row"), scan(F.col("text"), mask=True).alias("found"))

    @F.arrow_udf("string")
    def masked(texts: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array([mask_text(t.as_py(), p.as_py()) if len(p.values or ()) else None
                         for t, p in zip(texts, parts, strict=True)], pa.string())

    weak = F.size("found.weak") > 0
    waiting = materialize(scanned.where(weak).select(
        "row", text_key(F.col("row.text")).alias("text_key"), "found.strong", "found.weak"), "secrets-stage")
    linked = waiting.join(link_parts(waiting), "text_key", "left").select(
        "row", F.concat("strong", F.coalesce("linked", F.array().cast(f"array<{PART}>"))).alias("parts"))
    return (scanned.where(~weak).select(rewritten(F.col("found.clean")))
            .unionByName(linked.select(rewritten(masked("row.text", "parts")))).select("row.*"))
