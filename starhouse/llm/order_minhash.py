"""Order MinHash fingerprints: document signatures that follow edit distance, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_BITS = 6
PER_SLOT = 2
PLACE_BITS = 31             # an array holds no more words than that
PLACE = (1 << PLACE_BITS) - 1
SIGN = -1 << 63


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text: an array of 64 longs. Null counts as empty.

    The k-mers are pairs of neighbouring words, the last word standing alone. Equal k-mers
    are numbered by occurrence, so repeats count. Each of 64 slots ranks all numbered k-mers
    in an order of its own, keeps the two smallest, puts them in text order and hashes the
    pair. Moved or edited passages therefore change the slots they touch, even where the set
    of words stays the same. A slot's number stands above the 32 bits of its hash.

    One hash assigns each k-mer to a slot, which ranks it before all others. In a long text
    every slot finds its two among those; only short texts are ranked as a whole.

    Hash and place in the text share one long, so that sorts work on plain numbers.
    """
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    packed = let(words, lambda w: F.sort_array(F.transform(w, lambda x, i: _pack(F.xxhash64(x, F.get(w, i + 1)), i))))
    return let(let(packed, _numbered), _slots)


def _pack(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(~PLACE).bitwiseOR(place.cast("long").bitwiseAND(PLACE))


def _numbered(kmers: Column) -> Column:
    """Sorted hashes of (k-mer, occurrence) from sorted k-mers: each run of equal k-mers is counted through."""
    kmer = lambda i: kmers[i].bitwiseAND(~PLACE)
    size = F.size(kmers)
    begins = F.filter(F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | (kmer(i) != kmer(F.greatest(i - 1, F.lit(0)))))

    def run(starts: Column) -> Column:
        return F.flatten(F.transform(starts, lambda first, n: F.transform(
            F.sequence(first, F.coalesce(F.get(starts, n + 1), size) - 1),
            lambda i: _pack(F.xxhash64(kmer(i), i - first), kmers[i]))))

    return F.sort_array(let(begins, run))


def _slot(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - SLOT_BITS).cast("int")


def _entry(slot: Column, packed: Column) -> Column:
    return F.struct(slot.alias("slot"), packed.bitwiseAND(PLACE).alias("place"), packed.bitwiseAND(~PLACE).alias("hash"))


def _slots(hashes: Column) -> Column:
    """The fingerprint from the sorted hashes of all numbered k-mers."""
    # The smallest two of each slot that has two k-mers of its own.
    same = lambda x, i: F.coalesce(_slot(F.get(hashes, i)) == _slot(x), F.lit(False))
    own = F.filter(hashes, lambda x, i: ~same(x, i - PER_SLOT) & (same(x, i + 1) | same(x, i - 1)))

    def ranked(slot: Column) -> Column:
        """The slot's smallest two of all k-mers; the one of its own, if any, comes first."""
        def rank(x: Column) -> Column:
            value = _pack(F.xxhash64(x.bitwiseAND(~PLACE), slot), x)
            return F.when(_slot(x) == slot, value.bitwiseOR(SIGN)).otherwise(value.bitwiseAND(~SIGN))
        return F.transform(F.slice(F.sort_array(F.transform(hashes, rank)), 1, PER_SLOT), lambda x: _entry(slot, x))

    def tuples(kept: Column) -> Column:
        after = lambda x, i: F.when(F.get(kept, i + 1)["slot"] == x["slot"], F.get(kept, i + 1)["hash"])
        first = lambda x, i: (i == 0) | (kept[F.greatest(i - 1, F.lit(0))]["slot"] != x["slot"])
        hashed = F.transform(kept, lambda x, i: F.when(first(x, i), F.shiftleft(x["slot"].cast("long"), 32).bitwiseOR(
            F.xxhash64(x["hash"], after(x, i)).bitwiseAND(0xFFFFFFFF))))
        return F.filter(hashed, lambda x: x.isNotNull())

    def chosen(full: Column) -> Column:
        others = F.array_except(F.sequence(F.lit(0), F.lit((1 << SLOT_BITS) - 1)), F.transform(full, _slot))
        return F.sort_array(F.concat(F.transform(full, lambda x: _entry(_slot(x), x)), F.flatten(F.transform(others, ranked))))

    return let(let(own, chosen), tuples)


def likeness(a: Column, b: Column) -> Column:
    """Share of the slots that agree in two fingerprints, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.lit(1 << SLOT_BITS)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of hexadecimal numbers."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), "-")
