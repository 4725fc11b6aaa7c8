from pyspark.sql.functions import array_repeat, lit

from tablewash.llm.fingerprints import (
    NUM_LANES,
    subtract_text,
    fingerprint,
    fingerprint_groups,
    insert,
    tanimoto_similarity,
    to_hex,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def of(*paragraphs: str):
    return fingerprint(lit("\n".join(paragraphs)))


def test_fingerprint_ignores_order_and_line_endings_but_not_duplicates(spark):
    row = (
        spark.range(1)
        .select(
            of("a", "b"), of("b\r", "", "a"), of("a", "b", "b"), of("ab"), of("A", "b")
        )
        .first()
    )
    assert row[0] == row[1]
    assert len({tuple(lanes) for lanes in row}) == 4


def test_incremental_updates_match_recomputed_fingerprint(spark):
    updated = subtract_text(insert(of("a", "b", "c"), lit("d\ne")), lit("b"))
    row = spark.range(1).select(updated, of("e", "a", "c", "d")).first()
    assert row[0] == row[1]


def test_lane_overflow_wraps_and_is_reversible(spark):
    max_lanes = array_repeat(lit(2**31 - 1), NUM_LANES)
    overflowed = insert(max_lanes, lit("a"))
    row = (
        spark.range(1)
        .select(overflowed, subtract_text(overflowed, lit("a")), max_lanes)
        .first()
    )
    assert min(row[0]) < 0 and row[1] == row[2]


def test_similarity_reflects_paragraph_overlap(spark):
    paragraphs = [generate_text(seed, 5) for seed in range(60)]
    fingerprints = [of(*paragraphs[offset : offset + 30]) for offset in (0, 3, 15, 30)]
    scores = (
        spark.range(1)
        .select(
            *[
                tanimoto_similarity(fingerprints[0], other)
                for other in [*fingerprints, of()]
            ]
        )
        .first()
    )
    assert (
        scores[0] == 1
        and 0.7 < scores[1] < 0.92
        and 0.15 < scores[2] < 0.5
        and scores[3] < 0.2
        and scores[4] == 0
    )


def test_fingerprints_edge_cases_without_python_udfs(spark):
    fingerprints = documents(spark, EDGE_CASE_ROWS).select(
        "text", to_hex(fingerprint("text")).alias("hex")
    )
    assert "Python" not in fingerprints._jdf.queryExecution().executedPlan().toString()
    pairs = {(row.text or "", row.hex) for row in fingerprints.collect()}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert ("", "0" * 8 * NUM_LANES) in pairs


def test_group_fingerprint_matches_fingerprint_of_combined_paragraphs(spark):
    docs = documents(
        spark, [(None, "a\nb"), (None, "c"), (None, "c"), (1, None), (1, "c\nb\nc\na")]
    )
    first, second = fingerprint_groups(docs, ["doc_id"]).collect()
    assert (
        first.lanes
        == second.lanes
        == spark.range(1).select(of("a", "b", "c", "c")).first()[0]
    )
    assert fingerprint_groups(documents(spark, []), ["doc_id"]).collect() == []
