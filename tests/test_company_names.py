import random
import string
from itertools import combinations, permutations

from tablewash.operators.similarity import LONG_NAME_THRESHOLD, find_one_edit_pairs
from tablewash.plans import company_identity, company_names
from tablewash.queries import company_names as queries


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def make_events_df(spark, rows):
    return spark.createDataFrame(
        rows,
        "company string, location string, industry string, funds_raised_millions int",
    )


def test_name_pairs_match_brute_force_comparison(spark):
    rng = random.Random(0)
    names = {
        "".join(rng.choices("ab 😀", k=rng.randint(1, 6))).strip() for _ in range(400)
    } - {""}
    names |= {"x" * 2000, "x" * 1999 + "y", "x" * 1999 + "yy", "cd", "dc"}
    stem = "".join(rng.choices("ab😀", k=LONG_NAME_THRESHOLD - 2))
    names |= {
        prefix + stem + suffix
        for prefix in ("", "a", "b")
        for suffix in ("", "a", "b", "ab", "aab", "aab c", "a c")
    }
    events_df = make_events_df(spark, [(name, None, None, None) for name in names])

    typo_pairs = sorted(
        row[:2] for row in company_names.misspelled_companies(events_df).collect()
    )
    assert typo_pairs == [
        pair for pair in combinations(sorted(names), 2) if is_one_edit_apart(*pair)
    ]
    prefix_pairs = sorted(
        row[:2] for row in company_names.lookalike_companies(events_df).collect()
    )
    assert prefix_pairs == [
        (a, b) for a, b in permutations(sorted(names), 2) if b.startswith(a + " ")
    ]


def test_spanning_pairs_connect_cluster_without_generating_all_pairs(spark):
    events_df = make_events_df(
        spark,
        [
            (f"Depot {letter}", None, None, None)
            for letter in string.ascii_uppercase + "Q"
        ],
    )
    names_df = company_names.distinct_names(
        company_names.build_name_profiles(events_df)
    )
    assert find_one_edit_pairs(names_df, spanning=True).count() == 25
    assert {
        row[2:] for row in company_names.company_name_clusters(events_df).collect()
    } == {("depot q", 26, 27)}


def test_entity_resolution_requires_more_than_name_similarity(spark):
    # Synthetic companies; the first name in each group is the expected canonical name.
    groups = [
        [
            ("Nordvik Freight", "Köln", "Shipping", 40),
            ("Nordvik Freight", "Oslo", "Shipping", 55),
            ("NORDVIK FREIGHT ", "Köln", "Shipping", 55),
            ("Nordvik Freigt", "KÃ¶ln", None, None),
            ("Nordvik Freigt.", "Bergen", "Shipping", None),
            ("Nordvik Freight (see note)", "Oslo", None, 55),
        ],
        [("Nordvik Fright", "Lima", "Film", 900)],
        [("Nordvik", "Oslo", "Shipping", 45)],
        [
            ("Solara", "Rome", "Crypto", 730),
            ("Solara", "Rome", None, 730),
            ("Solara Labs", "Rome", "CryptoCurrency", 730),
        ],
        [("Zap", "Lima", "Travel", 5)],
        [("Zip", "Oslo", "Travel", 5)],
    ]
    events_df = make_events_df(
        spark,
        [row for group in groups for row in group]
        + [(None, "Oslo", None, 1), (" ", "Oslo", None, 1)],
    )
    resolved_rows = company_identity.resolve_identities(events_df).collect()
    expected = {
        row[0].strip().lower(): group[0][0] for group in groups for row in group
    }
    assert {row.company_name: row.canonical_name for row in resolved_rows} == expected
    assert len(resolved_rows) == len(expected) and len(
        {row.company_id for row in resolved_rows}
    ) == len(groups)


def test_name_without_attributes_does_not_merge_distinct_companies(spark):
    rows = [("Nordvik Freight", "Oslo", "Shipping", 40)] * 2 + [
        ("Nordvik Bright", "Lima", "Film", 900)
    ]
    resolved_df = company_identity.resolve_identities(
        make_events_df(spark, rows + [("Nordvik Fright", None, None, None)] * 3)
    )
    company_ids = {row.company_name: row.company_id for row in resolved_df.collect()}
    assert (
        company_ids["nordvik freight"]
        == company_ids["nordvik fright"]
        != company_ids["nordvik bright"]
    )


def test_skewed_name_does_not_cause_join_fan_out(large_scale):
    paired_names = [f"hub{index}" for index in range(30)]
    pairs = [pair for name in paired_names for pair in [("hub", name), (name, "hub")]]
    pairs = large_scale.createDataFrame(pairs, "name_a string, name_b string")
    location_rows = [("hub", str(location_id)) for location_id in range(200)] + [
        (name, str(190 + n)) for n, name in enumerate(paired_names)
    ]
    profiles_df = large_scale.createDataFrame(
        location_rows, "name string, location string"
    )
    assert (
        company_names.build_attribute_probes(
            pairs, profiles_df.withColumnRenamed("location", "value")
        ).count()
        == 60
    )
    shared_attributes_df = company_names.with_shared_attributes(
        pairs, profiles_df, ["location"]
    )
    assert dict(shared_attributes_df.groupBy("same_location").count().collect()) == {
        True: 20,
        False: 40,
    }


def test_entity_resolution_is_consistent_with_match_evidence(spark, small_source):
    company_ids = {
        row.company_name: row.company_id
        for row in queries.resolve_company_identity(spark, small_source).collect()
    }
    pairs = queries.company_match_evidence(spark, small_source).collect()
    assert all(
        company_ids[pair.name_a] == company_ids[pair.name_b]
        for pair in pairs
        if pair.same_company
    )

    def compute_match_rate(relation):
        decisions = [pair.same_company for pair in pairs if pair.relation == relation]
        return sum(decisions) / len(decisions)

    assert compute_match_rate("slip") > 0.9 and compute_match_rate("extension") < 0.1


def test_entity_resolution_handles_edge_case_rows_and_empty_input(
    spark, odd_source, empty_source
):
    resolved_rows = queries.resolve_company_identity(spark, odd_source).collect()
    assert len({row.company_name for row in resolved_rows}) == len(resolved_rows) > 0
    assert sum(
        {row.company_id: row.company_rows for row in resolved_rows}.values()
    ) == sum(row.row_count for row in resolved_rows)
    assert queries.resolve_company_identity(spark, empty_source).collect() == []
