"""Data quality checks on layoff events before and after cleaning."""

from pyspark.sql import DataFrame

from tablewash.functions.conditions import all_null
from tablewash.functions.dates import parse_date_us
from tablewash.functions.matching import collation_sort_key, match_key
from tablewash.functions.numbers import percent
from tablewash.functions.text import blank_to_null, repair_mojibake
from tablewash.operators.duplicates import (
    GROUP,
    count_duplicate_rows,
    group_key,
    with_group_key,
)
from tablewash.operators.grouping import ROWS, aggregate, key_of, summarize
from tablewash.operators.imputation import donor_counts, donor_values
from tablewash.operators.joins import lookup_join
from tablewash.operators.profiling import build_quality_scorecard
from tablewash.operators.reshaping import stack_expr
from tablewash.plans import layoff_cleaning as rules
from tablewash.sources.scratch import materialize
from tablewash.sources.tables import TYPED_LAYOFF_FIELDS

_MISSING_INDUSTRY = "industry IS NULL OR industry = ''"


def _count_by_location_and_country(events: DataFrame) -> DataFrame:
    non_null = events.filter("location IS NOT NULL AND country IS NOT NULL")
    return summarize(non_null, ["location", "country"], row_count=ROWS)


def quality_scorecard(raw: DataFrame) -> DataFrame:
    """Count the raw rows that fail each of the five data quality checks. A row may fail several."""
    country_mismatch_count = aggregate(
        _count_by_location_and_country(raw),
        [key_of("location")],
        "sum(row_count) - max(row_count) AS strays",
    ).selectExpr("coalesce(sum(strays), 0)")
    return build_quality_scorecard(
        raw.withColumn("event_date", parse_date_us("date_text")),
        row_checks={
            "validity": "date_text IS NOT NULL AND event_date IS NULL",
            "completeness": _MISSING_INDUSTRY,
            "unneeded": all_null(rules.MEASURES),
        },
        table_checks={
            "uniqueness": count_duplicate_rows(raw, rules.DUPLICATE_KEYS),
            "consistency": country_mismatch_count,
        },
    )


def duplicate_date_conflicts(raw: DataFrame) -> DataFrame:
    """Return groups that deduplication would merge despite differing dates, with the layoffs that could be lost."""
    groups = aggregate(
        with_group_key(raw, rules.DUPLICATE_KEYS).withColumn(
            "event_date", parse_date_us("date_text")
        ),
        [GROUP, "total_laid_off"],
        "min(src_id) AS kept_src_id",
        "count(*) AS copies",
        "count(DISTINCT event_date) AS num_of_dates",
        "min(event_date) AS first_date",
        "max(event_date) AS last_date",
    )
    return groups.filter("num_of_dates > 1").selectExpr(
        f"* EXCEPT ({GROUP}, total_laid_off)",
        "total_laid_off * (num_of_dates - 1) AS layoffs_at_stake",
    )


def residual_duplicates(cleaned: DataFrame) -> DataFrame:
    """Return groups of rows that became duplicates during cleaning, with the layoffs they overcount in reports."""
    groups = aggregate(
        with_group_key(cleaned, list(TYPED_LAYOFF_FIELDS)),
        [GROUP, "event_date", "total_laid_off"],
        "min(src_id) AS first_src_id",
        "max(src_id) AS last_src_id",
        "count(*) AS copies",
        "min_by(company, src_id) AS company",
    )
    return groups.filter("copies > 1").selectExpr(
        "first_src_id",
        "last_src_id",
        "copies",
        "company",
        "event_date",
        "total_laid_off * (copies - 1) AS overcounted_layoffs",
    )


def change_log(raw: DataFrame, corrections: rules.Corrections) -> DataFrame:
    """Return an audit log of cleaning: removed rows with the reason, and text changes with old and new values.

    The raw values are carried through the rules in a struct column, so only ids are joined back to the raw table.
    """
    with_originals = raw.selectExpr(
        "*", f"struct({', '.join(rules.TEXT_COLUMNS)}) AS raw"
    )
    standardized = materialize(rules.standardize(rules.deduplicate(with_originals)))
    cleaned = rules.finish(
        rules.fill_industries(standardized, corrections), corrections
    )

    before_and_after = {name: [f"raw.{name}", name] for name in rules.TEXT_COLUMNS}
    log = (
        cleaned.selectExpr(
            "src_id",
            stack_expr(before_and_after, "column_name", "old_value", "new_value"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "src_id", "column_name", "'changed' AS outcome", "old_value", "new_value"
        )
    )
    removed = {
        "duplicate": raw.join(standardized, "src_id", "left_anti"),
        "no_measure": standardized.filter(all_null(rules.MEASURES)),
    }
    for outcome, rows in removed.items():
        log = log.union(
            rows.selectExpr("src_id", "'*'", f"'{outcome}'", "NULL", "NULL")
        )
    return log


def companies_missing_industry(raw: DataFrame) -> DataFrame:
    """Return all rows of companies with a missing industry on any row, for reviewing imputation candidates."""
    missing = (
        raw.filter("company IS NOT NULL")
        .filter(_MISSING_INDUSTRY)
        .withColumns(group_key(raw, ["company"]))
    )
    return lookup_join(
        raw,
        materialize(missing.select(GROUP).distinct()),
        group_key(raw, ["company"]),
        "left_semi",
    )


def industry_donors(raw: DataFrame) -> DataFrame:
    """For each row with a null or empty industry, return candidate industries from the same company and location."""
    candidates = donor_values(
        raw.withColumn("industry", blank_to_null("industry")),
        rules.INDUSTRY_DONOR_KEYS,
        "industry",
    )
    return candidates.selectExpr(
        "src_id", "company", "location", "industry AS donor_industry", "donors"
    )


def date_donors(events: DataFrame) -> DataFrame:
    """Return candidate dates for undated events, taken from rows that match on ``DATE_DONOR_KEYS``."""
    return donor_counts(events, rules.DATE_DONOR_KEYS, "event_date").selectExpr(
        *rules.DATE_DONOR_KEYS,
        "event_date AS donor_date",
        "recipients AS undated_rows",
        "donors",
        "recipients * donors AS pairs",
    )


def locations_by_country(events: DataFrame) -> DataFrame:
    """Return each country's distinct locations, sorted by country for manual review."""
    pairs = summarize(events, ["country", "location"], row_count=ROWS)
    return pairs.selectExpr("country", "location").orderBy(
        collation_sort_key("country"), collation_sort_key("location")
    )


def location_country_conflicts(events: DataFrame) -> DataFrame:
    """Return the countries of each location that has several. ``is_usual`` flags the most frequent, including ties."""
    location_window = f"OVER (PARTITION BY {key_of('location')})"
    pairs = _count_by_location_and_country(events).selectExpr(
        "*",
        f"sum(row_count) {location_window} AS location_rows",
        f"row_count = max(row_count) {location_window} AS is_usual",
    )
    return (
        pairs.filter("row_count < location_rows")
        .withColumn("percentage", percent("row_count", "location_rows", 2))
        .selectExpr("location", "country", "row_count", "percentage", "is_usual")
    )


def garbled_locations(raw: DataFrame, location_fixes: DataFrame) -> DataFrame:
    """Return mojibake locations not covered by ``location_fixes``, each with a fix from a single decoding pass."""
    locations = aggregate(
        raw.selectExpr("trim(location) AS location"),
        ["location"],
        "count(*) AS row_count",
    )
    candidates = locations.withColumns(
        {"proposed_value": repair_mojibake("location"), "listed": match_key("location")}
    )
    fix_keys = location_fixes.select(match_key("old_value").alias("listed"))
    unmatched = candidates.join(fix_keys, "listed", "left_anti").filter(
        "proposed_value IS NOT NULL"
    )
    return unmatched.selectExpr("location", "proposed_value", "row_count")
