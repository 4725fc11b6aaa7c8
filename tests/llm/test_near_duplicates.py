import random
import re
from itertools import combinations

import numpy as np
import pytest

from tablewash.llm import near_duplicates
from tablewash.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tablewash.llm.shingles import (
    MinMaxHasher,
    SimilarityConfig,
    intersection_sizes,
    hamming_distances,
    parity_sketch,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    sort_rows,
    generate_text,
)

TRIGRAM_SIMILARITY = SimilarityConfig(words=3, threshold=0.85)


def brute_force_near_duplicates(
    rows: list[tuple], shingle_size: int = 3, threshold_pct: int = 85
) -> list[tuple]:
    def get_shingles(text: str) -> set:
        words = re.findall(
            r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        } - {()}

    sets, labels = [get_shingles(text or "") for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
            and labels[a] != labels[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids = [
        [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        for label in labels
    ]
    min_ids = [min(members, default=None) for members in ids]
    return sort_rows(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, sets, min_ids)
    )


def mutate_text(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher = MinMaxHasher(100)
    rng = np.random.default_rng(0)
    samples = rng.integers(0, 2**64, (300, 100), np.uint64)
    matches = np.array(
        [
            hasher.signature(sample[:80]) == hasher.signature(sample[20:])
            for sample in samples
        ]
    )
    assert [matches[:, :50].mean(), matches[:, 50:].mean()] == pytest.approx(
        [0.6, 0.6], abs=0.015
    )


def test_sketch_distances_are_lower_bounds_and_intersections_are_exact():
    rng = random.Random(0)
    texts = [
        mutate_text(generate_text(1, size), num_edits, rng)
        for size in (3, 80, 90, 400)
        for num_edits in (0, 1, 9)
    ]
    sets = [TRIGRAM_SIMILARITY.hashes(text.encode()) for text in texts]
    left, right = np.triu_indices(len(sets), 1)
    overlaps = np.array(
        [len(np.intersect1d(sets[a], sets[b])) for a, b in zip(left, right)]
    )
    distances = np.array(
        [len(np.setxor1d(sets[a], sets[b])) for a, b in zip(left, right)]
    )
    lower_bounds = hamming_distances(list(map(parity_sketch, sets)), left, right)
    assert (lower_bounds <= distances).all() and (
        lower_bounds[distances < 30] >= 0.6 * distances[distances < 30]
    ).all()
    assert (intersection_sizes(sets)[left, right] == overlaps).all()


def test_clustering_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (60, "ONE"),
        (61, "É"),
        (62, "é"),
        (63, mutate_text(generate_text(2, 40_000), 300, random.Random(0))),
    ]
    # 17 of 20 shared shingles exactly meets the threshold; 16 of 19 falls below it.
    rows += enumerate(
        [
            make_numbered_words(*bounds)
            for bounds in [(0, 22), (0, 19), (30, 51), (30, 48)]
        ],
        70,
    )
    rows += [
        (200 - step, make_numbered_words(100 + 6 * step, 200 + 6 * step))
        for step in range(25)
    ]
    assert collect_sorted(
        find_near_duplicate_clusters(documents(spark, rows), TRIGRAM_SIMILARITY)
    ) == brute_force_near_duplicates(rows)


def test_finds_all_matches_in_oversized_buckets(spark, monkeypatch):
    # Tiny cells and sketches that prune no candidates defer most matches to the later rounds.
    for name, value in {
        "_FIRST_CELL_NODES": 2,
        "_FIRST_NOMINATIONS": 1,
        "_CELL_NODES": 16,
        "_NOMINATIONS": 1,
    }.items():
        monkeypatch.setattr(near_duplicates, name, value)
    monkeypatch.setattr(near_duplicates, "parity_sketch", lambda hashes: bytes(8))
    rng = random.Random(1)
    base_texts = [mutate_text(generate_text(7, 100), 3, rng) for _ in range(50)]
    rows = list(
        enumerate(base_texts + [mutate_text(text, 1, rng) for text in base_texts])
    )
    expected = brute_force_near_duplicates(rows)
    assert 25 < sum(is_representative for *_, is_representative in expected) <= 50
    assert (
        collect_sorted(
            find_near_duplicate_clusters(documents(spark, rows), TRIGRAM_SIMILARITY)
        )
        == expected
    )


def test_keeps_one_row_per_cluster_on_skewed_input(large_scale):
    rng = random.Random(2)
    texts = [generate_text(8, 150)] * 30 + [
        mutate_text(generate_text(9, 150), 1, rng) for _ in range(8)
    ]
    texts += [generate_text(n, 30) for n in range(50)]
    rows = [*enumerate(texts), (500, None), (501, "")]
    docs = documents(large_scale, rows + [rows[0], rows[40]] * 5)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted(deduplicated.select("doc_id")) == sort_rows(
        row[:1] for row in brute_force_near_duplicates(rows, 5, 80) if row[3]
    )


def test_empty_input_has_no_clusters(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).collect() == []
