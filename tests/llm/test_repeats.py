import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewash.llm.repeats import BYTES, WORDS, remove_repeats
from tablewash.llm.suffixes import find_matching_suffixes, fragments
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"abababab", b"aaaaaaaaaa"]), max_size=40
).map(b"".join)


def count_all_windows(
    rows: list[tuple], width: int, token_pattern: bytes
) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    matches_by_doc = [
        list(re.finditer(token_pattern, text, re.DOTALL)) for text in texts
    ]
    windows_by_doc = [
        list(
            zip(*([match[1] for match in matches][offset:] for offset in range(width)))
        )
        for matches in matches_by_doc
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    expected = []
    for (doc_id, _), text, matches, windows in zip(
        rows, texts, matches_by_doc, windows_by_doc
    ):
        coverage_deltas = [0] * (len(text) + 1)
        for offset in (
            offset for offset, window in enumerate(windows) if counts[window] > 1
        ):
            coverage_deltas[matches[offset].start()] += 1
            coverage_deltas[matches[offset + width - 1].end()] -= 1
        removal_mask = bytes(coverage > 0 for coverage in accumulate(coverage_deltas))
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
                retained_bytes,
            )
        )
    return sort_rows(expected)


def cut(spark, rows: list[tuple], *args, **kwargs) -> list[tuple]:
    results = remove_repeats(documents(spark, rows), *args, **kwargs).collect()
    return sort_rows(
        (row.document.doc_id, list(map(tuple, row.spans)), row.kept) for row in results
    )


@settings(max_examples=200, deadline=None)
@given(repetitive_bytes, st.integers(1, 20))
def test_radix_sort_groups_exactly_the_duplicate_windows(text, width):
    windows = [text[offset : offset + width] for offset in range(len(text) - width + 1)]
    suffixes = np.arange(len(windows))
    matching_offsets = find_matching_suffixes(
        np.frombuffer(text, np.uint8), suffixes, suffixes == 0, width
    )
    assert [windows[offset] for offset in matching_offsets] == sorted(
        window for window in windows if windows.count(window) > 1
    )


@settings(max_examples=200, deadline=None)
@given(repetitive_bytes, st.integers(1, 20))
def test_duplicate_windows_share_an_anchor_flagged_as_repeated(text, width):
    anchors, starts = {}, []
    for batch in fragments(np.frombuffer(text, np.uint8), width, 2 * width // 3):
        for anchor, start, count, is_repeated in zip(*batch):
            for offset in range(start, start + count):
                window = text[offset : offset + width]
                assert window not in anchors or (
                    anchors[window] == anchor and is_repeated
                )
                anchors[window] = anchor
                starts.append(offset)
    assert starts == list(range(len(text) - width + 1))


def test_removes_exactly_the_repeated_bytes_from_edge_case_rows(spark):
    letters = "".join(random.Random(0).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=200))
    # One passage is exactly one window long, one is a byte shorter, and the third repeats only across a document boundary.
    texts = [f"1{letters[:24]}2{letters[30:53]}3", f"4{letters[:24]}5{letters[30:53]}6"]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, letters[60:80], letters[80:100], letters[60:100]], 60),
    ]
    assert cut(spark, rows, 24) == count_all_windows(rows, 24, b"(.)")


def test_result_is_exact_when_skewed_passage_is_repartitioned(large_scale):
    rows = [
        (
            n,
            f"{generate_text(n, 12)} {generate_text(999, 14)} {generate_text(n + 100, 12)}",
        )
        for n in range(40)
    ]
    assert cut(large_scale, rows, 40, BYTES, bucket_size=2) == count_all_windows(
        rows, 40, b"(.)"
    )


def test_word_windows_ignore_whitespace_differences(spark):
    passage = generate_text(999, 8)
    rows = list(
        enumerate(
            [
                f" a {passage} b",
                "é " + passage.replace(" ", "\n "),
                generate_text(998, 7),
                generate_text(998, 7),
                None,
            ]
        )
    )
    assert cut(spark, rows, 8, WORDS) == count_all_windows(rows, 8, rb"(\S+)\s*")


def test_empty_table_returns_no_rows(spark):
    assert cut(spark, [], 400) == []
