import random
import re
import string
import sys
import unicodedata
from itertools import product

import pytest
from pyspark.sql.functions import collect_list, count_distinct

from tablewash.functions.matching import (
    collation_sort_key,
    match_key,
    row_key,
    starts_with,
)
from tablewash.plans import layoff_reports
from tablewash.plans.company_names import sorted_company_list
from tests.rows import ACUTE

ASSIGNED_CHARS = [
    char
    for char in map(chr, range(sys.maxunicode + 1))
    if unicodedata.category(char) not in ("Cn", "Cs", "Co")
]
# The collation also equates some historic and minority-script letters that have no mapping in the Unicode data.
# Within commonly used Unicode blocks, the match key must reproduce those equivalences too.
COMMON_CHAR_PATTERN = re.compile(
    "[\u0000-\u024f\u0300-\u05ff\u0600-\u0673\u0679-\u06ff\u0900-\u0e7f\u1e00-\u217f\u3000\u3040-\u30ff"
    "\ufb00-\ufb06\uff00-\uff9f]"
)
COVERED_CHARS = list(filter(COMMON_CHAR_PATTERN.match, ASSIGNED_CHARS))


def find_collation_mismatches(spark, texts):
    """Return examples of strings that the match key and Spark's built-in collation group differently."""
    df = spark.createDataFrame([(text,) for text in set(texts)], "text string")
    df = df.select(
        "text",
        match_key("text").alias("key"),
        collation_sort_key("text").alias("collated"),
    )
    by_collation = df.groupBy("collated").agg(
        count_distinct("key").alias("n"), collect_list("text").alias("texts")
    )
    by_match_key = df.groupBy("key").agg(
        count_distinct("collated").alias("n"), collect_list("text").alias("texts")
    )
    return [
        row.texts
        for groups_df in (by_collation, by_match_key)
        for row in groups_df.filter("n > 1").take(5)
    ]


def test_match_key_agrees_with_collation_on_all_covered_characters(spark):
    ascii_strings = [
        "".join(letters)
        for size in (0, 2, 3)
        for letters in product(string.ascii_lowercase, repeat=size)
    ]
    decomposed = [unicodedata.normalize("NFD", char) for char in COVERED_CHARS]
    assert (
        find_collation_mismatches(spark, COVERED_CHARS + decomposed + ascii_strings)
        == []
    )


def test_match_key_agrees_with_collation_on_case_and_normalization_variants(spark):
    pairs = {
        (char, variant)
        for char in ASSIGNED_CHARS
        for variant in (
            char.upper(),
            char.lower(),
            *(unicodedata.normalize(form, char) for form in ("NFD", "NFKD")),
        )
        if variant != char
    }
    pairs |= {
        ("e" + mark, "e")
        for mark in ASSIGNED_CHARS
        if unicodedata.name(mark, "").startswith("COMBINING")
    }
    df = spark.createDataFrame(list(pairs), "a string, b string")
    mismatches_df = df.filter(
        (match_key("a") == match_key("b"))
        != (collation_sort_key("a") == collation_sort_key("b"))
    )
    # For these eight code points, the collation differs from the Unicode data that the match key follows.
    known_exceptions = {0x0675, 0x0676, 0x0677, 0x0678, 0x1D4C, 0x1DD2, 0x2D6F, 0xFBDD}
    assert {ord(row.a[-1]) for row in mismatches_df.collect()} == known_exceptions


def test_company_counts_and_list_deduplicate_unicode_variants(spark):
    names = ["삼성", unicodedata.normalize("NFD", "삼성"), "cafe", "cafe\u1dc4"]
    events_df = spark.createDataFrame(
        [(name, "Korea") for name in names], "company string, country string"
    )
    assert layoff_reports.total_companies(events_df).collect() == [(2,)]
    assert layoff_reports.company_share_by_country(events_df).collect() == [
        ("Korea", 2, 100)
    ]
    assert sorted_company_list(events_df).collect() == [
        (1, "cafe", 2),
        (2, names[1], 2),
    ]


def test_match_key_agrees_with_collation_on_virama_sequences(spark):
    viramas = [
        char
        for char in COVERED_CHARS
        if unicodedata.name(char, "").endswith("SIGN VIRAMA")
    ]
    sequences = [
        char + virama
        for virama in viramas
        for char in COVERED_CHARS
        if ord(char) // 128 == ord(virama) // 128
    ]
    assert find_collation_mismatches(spark, COVERED_CHARS + sequences) == []


def test_match_key_agrees_with_collation_on_random_word_variants(spark):
    rng = random.Random(0)
    chars = [char for char in COVERED_CHARS if unicodedata.category(char)[0] in "LNPZ"]
    words = [
        "".join(rng.choices(alphabet, k=6))
        for alphabet in (chars, chars[:150])
        for _ in range(2000)
    ]
    variants = [
        unicodedata.normalize(form, case_variant)
        for word in words
        for case_variant in (word, word.upper(), word.lower())
        for form in ("NFC", "NFD")
    ]
    covered = set(COVERED_CHARS)
    assert (
        find_collation_mismatches(
            spark, [text for text in words + variants if set(text) <= covered]
        )
        == []
    )


@pytest.mark.parametrize(
    ("left", "right", "same"),
    [
        ("Café", "CAFE", True),
        (f"cafe{ACUTE}", "Café", True),
        ("Straße", "STRASSE", True),
        ("Łódź", "lodz", True),
        ("O’Neil", "o'neil", True),
        ("co\N{SOFT HYPHEN}op", "coop", True),
        ("① 𝐀cme ㈱", "1 Acme (株)", True),
        ("мой", "мои", False),
        ("株式会社", "株式会", False),
        ("Acme ", "Acme", False),
        ("Acme\t", "Acme ", False),
        ("A.B", "AB", False),
    ],
)
def test_match_key_equality(spark, left, right, same):
    df = spark.sql("SELECT ? AS `left text`, ? AS `right.text`", args=[left, right])
    assert (
        df.select(match_key("left text") == match_key("right.text")).first()[0] is same
    )


def test_row_key_distinguishes_column_boundaries_nulls_and_empty_strings(spark):
    rows = [
        ("ab", "c", 1),
        ("a", "bc", 1),
        ("a\x1fb", "", 1),
        ("a", "b", 1),
        ("", None, 1),
        (None, "", 1),
    ]
    rows += [("\x1a", "", 1), (None, None, 1), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, n int")
    assert df.select(row_key(df, ["x", "y", "n"])).distinct().count() == len(rows)
    assert df.select(row_key(df, ["n"])).distinct().count() == 2


def test_starts_with_matches_literal_prefix_ignoring_case_and_accents(spark):
    df = spark.createDataFrame(
        [("100% Ádá",), ("100 ada",), (" 100% ada",), (None,)], "name string"
    )
    assert [row[0] for row in df.select(starts_with("name", "100% AD")).collect()] == [
        True,
        False,
        False,
        None,
    ]
