"""Homomorphic multiset hashes of paragraphs (after Bellare and Micciancio, 1997), in built-in functions only.

Each paragraph, which is a line that is not empty, is hashed to a vector of ``LANES`` signed 16-bit numbers. A
fingerprint is the sum of these vectors modulo 2^32. So the order of paragraphs does not matter, their
multiplicity does, and a paragraph is inserted or deleted by adding or subtracting its own fingerprint.

The lanes are twice as wide as the terms, so the sums of a document rarely wrap. That makes a fingerprint
also a random projection of the paragraph counts, from which ``likeness`` estimates how many are shared.
It guards against accidents, not against someone who searches for collisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    lpad,
    sha2,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tablewash.llm.frames import named

NUM_LANES = 64
_TERM_BITS, _LANE_BITS = 16, 32
_HEX_DIGITS_PER_LANE = _LANE_BITS // 4


def _wrap_to_int32(total: Column) -> Column:
    """A 64-bit sum modulo 2^32, as a signed int."""
    return shiftright(shiftleft(total, 64 - _LANE_BITS), 64 - _LANE_BITS).cast("int")


def fingerprint(text: Column | str) -> Column:
    """The lanes of the whole text, as an array of ints. A null or empty text has no paragraphs: all are zero."""

    def add_paragraph(sums: Column, digest: Column) -> Column:
        return transform(
            sums,
            lambda total, lane: total
            + shiftright(xxhash64(lane, digest), 64 - _TERM_BITS),
        )

    paragraphs = array_remove(split(coalesce(named(text), lit("")), "[\r\n]"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
    zeros = array_repeat(lit(0).cast("long"), NUM_LANES)
    return aggregate(
        digests, zeros, add_paragraph, lambda sums: transform(sums, _wrap_to_int32)
    )


def insert(lanes: Column | str, text: Column | str) -> Column:
    """The fingerprint after the paragraphs of ``text`` are put in, anywhere."""
    return zip_with(
        named(lanes), fingerprint(text), lambda a, b: _wrap_to_int32(a.cast("long") + b)
    )


def subtract_text(lanes: Column | str, text: Column | str) -> Column:
    """The fingerprint after the paragraphs of ``text`` are taken out."""
    return zip_with(
        named(lanes), fingerprint(text), lambda a, b: _wrap_to_int32(a.cast("long") - b)
    )


def to_hex(lanes: Column | str) -> Column:
    """A fingerprint as lower-case text, eight digits per lane."""
    unsigned = transform(
        named(lanes), lambda lane: lane.cast("long").bitwiseAND((1 << _LANE_BITS) - 1)
    )
    return lower(
        array_join(
            transform(
                unsigned, lambda lane: lpad(F.hex(lane), _HEX_DIGITS_PER_LANE, "0")
            ),
            "",
        )
    )


def tanimoto_similarity(first: Column | str, second: Column | str) -> Column:
    """The Tanimoto coefficient of two fingerprint columns, from 0 to 1.

    It is 1 exactly if they are equal. Otherwise it estimates the shared fraction of paragraphs, to about 0.1.
    """

    def total(term) -> Column:
        terms = zip_with(
            named(first),
            named(second),
            lambda a, b: term(a.cast("double"), b.cast("double")),
        )
        return aggregate(terms, lit(0.0), lambda so_far, value: so_far + value)

    shared = greatest(total(lambda a, b: a * b), lit(0.0))
    distance = total(lambda a, b: (a - b) * (a - b))
    estimate = coalesce(1 / (1 + try_divide(distance, shared)), lit(0.0))
    return when(named(first) == named(second), 1.0).otherwise(estimate)


def fingerprint_groups(
    docs: DataFrame, keys: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """One ``lanes`` column for all paragraphs of each group: two copies of a shard agree in any row order.

    Lanes are summed inside each task first, so a group may be of any size. Null keys form a group, repeated
    rows count as often as they occur, other columns are ignored, and an empty table has no groups.
    """
    rows = docs.select(
        struct(*map(named, keys)).alias("group"), fingerprint(text_col).alias("lanes")
    )
    sums = [_wrap_to_int32(F.sum(col("lanes")[lane])) for lane in range(NUM_LANES)]
    return (
        rows.groupBy("group")
        .agg(array(*sums).alias("lanes"))
        .select("group.*", "lanes")
    )
