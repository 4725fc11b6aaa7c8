"""Exact similarity joins for near-duplicate names, without an all-pairs comparison.

The input has one row per distinct ``name`` with a unique ``name_id``, and should be materialized. Each name
is expanded into signatures that serve as blocking keys, so the cost scales with the size of the names and
of the result. Signatures are shuffled as hashes, and every candidate pair is verified against the names.
"""

from pyspark.sql import DataFrame

from tablewash.operators.grouping import aggregate, with_scalar
from tablewash.operators.joins import salted_join
from tablewash.operators.parallelism import spread
from tablewash.sources.scratch import materialize

# Hashing each signature from scratch is quadratic in the name's length. Names longer than this, such as
# pasted notes, use a near-linear algorithm with a higher per-character cost.
LONG_NAME_THRESHOLD = 200


def _delete_char_sql(column: str) -> str:
    return f"overlay({column} PLACING '' FROM place FOR 1)"


def _deletion_variant_hashes(names_df: DataFrame) -> DataFrame:
    """Return the hash (``rest``) of each name with the character at ``place`` deleted; position 0 deletes nothing.

    A long name's hash is the XOR of its (character, position) hashes, so cumulative XORs give all its deletion
    variants. Names exactly at the threshold are hashed both ways, so they can match shorter and longer names.
    """
    short_hashes_df = (
        spread(names_df.filter(f"length(name) <= {LONG_NAME_THRESHOLD}"))
        .selectExpr("name_id", "name", "explode(sequence(0, length(name))) AS place")
        .selectExpr(
            "name_id",
            "place",
            f"xxhash64(if(place = 0, name, {_delete_char_sql('name')})) AS rest",
        )
    )
    # Prepend a padding character so that position 0 gets a row.
    char_hashes_df = (
        names_df.filter(f"length(name) >= {LONG_NAME_THRESHOLD}")
        .selectExpr("name_id", "posexplode(split(' ' || name, '')) AS (place, char)")
        .selectExpr(
            "name_id",
            "place",
            "xxhash64(char, place - 1) AS moved",
            "xxhash64(char, place) AS in_place",
        )
    )
    running_window = "OVER (PARTITION BY name_id ORDER BY place)"
    full_window = "OVER (PARTITION BY name_id)"
    hash_sql = f"bit_xor(in_place ^ moved) {running_window} ^ in_place ^ bit_xor(moved) {full_window}"
    return short_hashes_df.union(
        char_hashes_df.selectExpr(
            "name_id",
            "place",
            f"if(place = 0, bit_xor(in_place) {full_window}, {hash_sql})",
        )
    )


def find_one_edit_pairs(names_df: DataFrame, spanning: bool = False) -> DataFrame:
    """Return all pairs that differ by the insertion, deletion or substitution of one code point.

    The result has the two rows as structs ``a`` and ``b``, the smaller name first. The signatures are
    the name itself and its single-deletion variants. A variant is shared by at most one name per
    position and character of the alphabet, so group sizes are bounded regardless of table size.

    With ``spanning``, names that differ at the same position are paired with a single representative.
    This yields the same connected components with far fewer pairs.
    """
    variants_df = _deletion_variant_hashes(names_df).selectExpr(
        "*", "count(*) OVER (PARTITION BY rest) AS sharers"
    )
    shared_df = materialize(variants_df.filter("sharers > 1"))
    deletions_df = shared_df.filter("place > 0").selectExpr(
        "name_id AS id_a", "rest", "place"
    )
    targets_df = shared_df.selectExpr("name_id AS id_b", "rest", "place")
    if spanning:
        targets_df = aggregate(targets_df, ["rest", "place"], "max(id_b) AS id_b")
    # A substitution gives the same variant at the same position; for a deletion, the variant is the other name.
    substitution_pairs_df = deletions_df.join(targets_df, ["rest", "place"]).filter(
        "id_a < id_b"
    )
    deletion_pairs_df = deletions_df.join(
        targets_df.filter("place = 0").drop("place"), "rest"
    )
    candidates_df = aggregate(
        substitution_pairs_df.unionByName(deletion_pairs_df),
        ["id_a", "id_b"],
        "min(place) AS place",
    )

    records_df = names_df.selectExpr("name_id", "struct(*)").hint("merge")
    pairs_df = candidates_df.join(records_df.toDF("id_a", "x"), "id_a").join(
        records_df.toDF("id_b", "y"), "id_b"
    )
    return pairs_df.filter(
        f"{_delete_char_sql('x.name')} IN (y.name, {_delete_char_sql('y.name')})"
    ).selectExpr("if(x.name < y.name, x, y) AS a", "if(x.name < y.name, y, x) AS b")


def find_word_prefix_pairs(names_df: DataFrame) -> DataFrame:
    """Return all pairs in which one name starts with the other followed by a space.

    The result has the two rows as structs: ``a`` is the shorter name and ``b`` the longer one. Many
    names may start with the same word, so hot prefixes are salted. A long prefix is hashed only if
    some name has the same length.
    """
    long_lengths_df = names_df.filter(
        f"length(name) > {LONG_NAME_THRESHOLD}"
    ).selectExpr("collect_set(length(name)) AS long_sizes")
    char_scan_sql = (
        "transform(split(name, ''), (char, before) -> if(char = ' ', before, 0))"
    )
    word_counts_sql = "sequence(0, length(name) - length(replace(name, ' ')))"
    word_scan_sql = f"transform({word_counts_sql}, words -> length(substring_index(name, ' ', words)))"
    space_offsets_sql = (
        f"if(length(name) > {LONG_NAME_THRESHOLD}, {char_scan_sql}, {word_scan_sql})"
    )
    prefix_lengths_sql = f"filter({space_offsets_sql}, size -> size > 0 AND (size <= {LONG_NAME_THRESHOLD} OR array_contains(long_sizes, size)))"
    prefixes_df = with_scalar(
        names_df.filter("contains(name, ' ')"), long_lengths_df
    ).selectExpr(
        "name_id",
        f"explode(transform({prefix_lengths_sql}, size -> xxhash64(left(name, size)))) AS prefix",
    )
    full_names_df = names_df.selectExpr("xxhash64(name) AS prefix", "struct(*) AS a")
    candidates_df = salted_join(prefixes_df, full_names_df, ["prefix"], "inner")
    pairs_df = candidates_df.join(
        names_df.selectExpr("name_id", "struct(*) AS b").hint("merge"), "name_id"
    )
    return pairs_df.filter("startswith(b.name, a.name || ' ')").select("a", "b")
