import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from tablewash.jobs import repairs
from tablewash.plans import layoff_repairs
from tablewash.plans.layoff_reports import COMPANY_REPORTS
from tablewash.queries.common_sql import plain
from tablewash.queries.layoff_jobs_sql import LAYOFFS_REPORT_JOB
from tests.comparison import assert_matches_sql
from tests.rows import collect_multiset, make_layoff, write_source


def _parse_percentages(spark, texts) -> dict:
    df = spark.createDataFrame(
        [(text,) for text in texts], "percentage_laid_off string"
    )
    return {
        text: (fraction, status)
        for text, fraction, status in layoff_repairs.type_percentages(df).collect()
    }


def test_percentages_are_classified_by_format_and_range(spark):
    unparseable = [
        "n/a",
        ".5",
        "0,15",
        "1e-1",
        "1.",
        "+1",
        "15 %",
        "0.1\n",
        "\t1",
        "٠.٥",
        "-",
        "%",
    ]
    out_of_range = [
        "1.5",
        "15",
        "150%",
        "-1%",
        "9" * 80,
        "10000",
        f"1.{'0' * 60}1",
        f"-0.{'0' * 60}1",
    ]
    expected = {
        **dict.fromkeys([None, "", "  "], (None, "missing")),
        **dict.fromkeys(unparseable, (None, "unreadable")),
        **dict.fromkeys(out_of_range, (None, "out_of_range")),
        **dict.fromkeys(
            ["0.15", " 0.150 ", f"{'0' * 60}.15"], (Decimal("0.15"), "fraction")
        ),
        **dict.fromkeys(["0", "-0.00", f"0.0000004{'9' * 60}"], (0, "fraction")),
        **dict.fromkeys(["1", f"1.{'0' * 60}", "0.9999995"], (1, "fraction")),
        "15%": (Decimal("0.15"), "percent"),
        "100%": (1, "percent"),
        "0.00005%": (Decimal("0.000001"), "percent"),
    }
    assert _parse_percentages(spark, expected) == expected


def test_high_precision_fractions_avoid_double_rounding(spark):
    rng, expected = random.Random(5), {}
    for _ in range(500):
        number = (
            rng.choice(["0", "1", "99", "100"])
            + "."
            + "".join(rng.choices("00459", k=rng.randint(1, 50)))
        )
        suffix = rng.choice(["", "%"])
        with localcontext(prec=80, rounding=ROUND_HALF_UP):
            value = Decimal(number) / (100 if suffix else 1)
            expected[number + suffix] = (
                value.quantize(Decimal("0.000001")) if value <= 1 else None
            )
    assert {
        text: fraction
        for text, (fraction, _) in _parse_percentages(spark, expected).items()
    } == expected


def test_type_percentages_records_row_counts_by_status(spark, tmp_path, target):
    rows = [
        make_layoff(0, percentage_laid_off=text) for text in ("5%", "5%", "0.2", None)
    ]
    store = repairs.type_percentages(
        spark, write_source(tmp_path / "source", layoffs_history=rows), target
    )
    expected_counts = {
        "missing": 1,
        "unreadable": 0,
        "out_of_range": 0,
        "percent": 2,
        "fraction": 1,
    }
    assert store.notes["percentage_status"] == expected_counts


def test_repair_countries_uses_majority_country_per_location(spark, tmp_path, target):
    oslo_pairs = [
        ("Oslo", "norway"),
        ("OSLO", "norway"),
        ("Oslo", "Norway"),
        ("Oslo", "Peru"),
        ("Oslo", "Peru"),
    ]
    other_pairs = [
        ("Lima", "Peru"),
        ("Lima", "Peru."),
        ("Oslo ", "Chile"),
        ("Oslo", ""),
        (None, "Peru"),
    ]
    rows = [
        make_layoff(0, location=location, country=country)
        for location, country in oslo_pairs + other_pairs
    ]
    store = repairs.repair_countries(
        spark, write_source(tmp_path / "source", layoffs_history=rows), target
    )
    assert store.notes["country_status"] == {
        "unchecked": 2,
        "ambiguous": 2,
        "consistent": 4,
        "repaired": 2,
    }
    assert collect_multiset(
        store.read("country_changes").select("old_country", "new_country")
    ) == {("Peru", "norway"): 2}

    repaired_df = store.read(repairs.REPAIRED_TABLE).drop(
        "old_country", "country_status"
    )
    assert (
        layoff_repairs.repair_countries(repaired_df)
        .filter("country_status = 'repaired'")
        .isEmpty()
    )


def test_misspelled_company_names_resolve_to_one_identity(spark, tmp_path, target):
    names = [
        "Nordvik Freight",
        "Nordvik Freight",
        "Nordvik Freigt",
        " nordvik freight",
        "Quillon",
        " ",
        None,
    ]
    source = write_source(
        tmp_path / "source",
        layoffs_history=[make_layoff(0, company=name) for name in names],
    )
    store = repairs.report_by_identity(spark, source, target)
    inflation_df = store.read(repairs.INFLATION_TABLE)
    assert inflation_df.filter("report = 'total_companies'").first()[3:] == (
        5,
        3,
        66.67,
    )
    assert inflation_df.filter("measure = 'total_funds'").first()[3:] == (350, 350, 0.0)
    ranks_df = store.read("resolved_company_layoff_rank").select(
        "company", "total_layoffs", "layoff_rank"
    )
    assert set(collect_multiset(ranks_df)) == {
        ("Nordvik Freight", 400, 1),
        ("Quillon", 100, 2),
        (" ", 100, 2),
    }


def test_report_by_identity_matches_sql_for_stored_identities(
    spark, medium_source, odd_source, tmp_path
):
    report_names = ", ".join(f"'{report.__name__}'" for report in COMPANY_REPORTS)
    baseline_sql = f"FROM ({LAYOFFS_REPORT_JOB}) WHERE report IN ({report_names})"
    for index, source in enumerate([medium_source, odd_source]):
        store = repairs.report_by_identity(
            spark, source, str(tmp_path / f"target-{index}")
        )
        (identities_path,) = store.paths("company_identities")
        resolved_sql = f"""
        WITH renamed AS MATERIALIZED (
            SELECT e.* REPLACE (coalesce(canonical_name, company) AS company)
            FROM layoffs_history e LEFT JOIN '{identities_path.removeprefix("file:")}/*.parquet'
            ON company_name = nullif({plain("company")}, '')
        ) FROM (WITH layoffs_history AS (FROM renamed) {baseline_sql})"""
        for amount_col, sql in [
            ("amount_before", baseline_sql),
            ("amount_after", resolved_sql),
        ]:
            actual_df = store.read(repairs.INFLATION_TABLE).selectExpr(
                "report", "label", "measure", f"{amount_col} AS amount"
            )
            assert assert_matches_sql(actual_df, sql, source)


def test_inflation_is_null_for_empty_input(spark, empty_source, target):
    inflation_df = repairs.report_by_identity(spark, empty_source, target).read(
        repairs.INFLATION_TABLE
    )
    assert inflation_df.collect() == [
        ("total_companies", None, "total_companies", 0, 0, None)
    ]
