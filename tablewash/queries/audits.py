"""Data quality audits to run before cleaning: types, distinct values, missing data and inconsistencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tablewash.functions.dates import parse_date_iso, parse_date_us
from tablewash.functions.matching import matches_any, starts_with
from tablewash.operators import profiling, schema
from tablewash.operators.imputation import impute_unambiguous
from tablewash.operators.reshaping import union_with_label
from tablewash.operators.searching import lookup_by_name_or_prefix
from tablewash.plans import layoff_audits
from tablewash.plans import layoff_cleaning as rules
from tablewash.sources.tables import (
    LAYOFF_FIELDS,
    read_with_inferred_schema,
    read_table,
)


def _read_layoffs_raw(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "layoffs_raw").selectExpr(*rules.EVENT_COLUMNS)


def _read_layoffs_history(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "layoffs_history")


def describe_columns(spark: SparkSession, source: str) -> DataFrame:
    """List the stored column names and data types of the raw and history tables."""
    tables = ["layoffs_raw", "layoffs_history", "retail_raw"]
    return union_with_label(
        {
            name: schema.describe_columns(
                read_with_inferred_schema(spark, source, name)
            )
            for name in tables
        },
        "table_name",
    )


def mistyped_columns(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a data type for each raw string column based on its values."""
    tables = ["layoffs_raw", "retail_raw"]
    return union_with_label(
        {
            name: profiling.suggest_column_types(read_table(spark, source, name))
            for name in tables
        },
        "table_name",
    )


def distinct_values(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct values of the categorical columns, with counts of rows and spelling variants."""
    table_columns = {
        "layoffs_raw": rules.TEXT_COLUMNS,
        "retail_raw": ["gender", "product_category"],
    }
    audits = {
        name: profiling.distinct_values(
            read_table(spark, source, name), table_columns[name]
        )
        for name in table_columns
    }
    return union_with_label(audits, "table_name")


def date_parse_audit(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Return each date string with its parsed date. If ``strict``, an unparseable value fails the query."""
    audits = {
        name: profiling.date_parse_audit(
            read_table(spark, source, name), "date_text", parse, strict
        )
        for name, parse in {
            "layoffs_raw": parse_date_us,
            "retail_raw": parse_date_iso,
        }.items()
    }
    return union_with_label(audits, "table_name")


def trim_audit(
    spark: SparkSession, source: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each raw string value with its trimmed form."""
    return profiling.trim_audit(
        _read_layoffs_raw(spark, source), columns or rules.TEXT_COLUMNS
    )


def preview(spark: SparkSession, source: str, rows: int = 10) -> DataFrame:
    """Return the first rows of the raw layoffs table, ordered by row ID."""
    return _read_layoffs_raw(spark, source).orderBy(rules.ROW_ID).limit(rows)


def filter_prefix(spark: SparkSession, source: str, prefix: str = "Ada") -> DataFrame:
    """Return raw rows whose company name starts with ``prefix``, ignoring case and accents."""
    return _read_layoffs_raw(spark, source).filter(starts_with("company", prefix))


def filter_in(
    spark: SparkSession, source: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return all raw rows for the given companies, ignoring case and accents.

    Defaults to companies with a missing industry.
    """
    raw_df = _read_layoffs_raw(spark, source)
    return (
        layoff_audits.companies_missing_industry(raw_df)
        if names is None
        else raw_df.filter(matches_any("company", names))
    )


def _strings_to_df(spark: SparkSession, values: Sequence[str] | None) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values or ())).cast("array<string>"))
    )


def lookup_companies(
    spark: SparkSession,
    source: str,
    names: Sequence[str] | None = None,
    prefixes: Sequence[str] | None = None,
) -> DataFrame:
    """Return the raw rows matching each company name or prefix, plus any unmatched search terms.

    If neither list is given, defaults to the companies in ``industry_overrides`` and the prefix ``Ada``.
    """
    if names is None and prefixes is None:
        names_df = read_table(spark, source, "industry_overrides").select("company")
        prefixes = ["Ada"]
    else:
        names_df = _strings_to_df(spark, names)
    return lookup_by_name_or_prefix(
        _read_layoffs_raw(spark, source),
        "company",
        names_df,
        _strings_to_df(spark, prefixes),
    )


def missing_rows(
    spark: SparkSession, source: str, columns: Sequence[str] = ()
) -> DataFrame:
    """For each of ``columns`` (all by default), return the raw rows where it is null, empty or zero."""
    return profiling.missing_rows(
        _read_layoffs_raw(spark, source), columns or list(LAYOFF_FIELDS)
    )


def missing_profile(
    spark: SparkSession, source: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the null rate per raw column, defaulting to the columns that cleaning cannot impute."""
    return profiling.missing_profile(
        _read_layoffs_raw(spark, source), columns or rules.profiled_columns("date_text")
    )


def sparse_columns(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each column of the layoffs history table is too sparse to keep."""
    history_df = _read_layoffs_history(spark, source)
    profile_df = profiling.missing_profile(history_df, history_df.columns)
    return profile_df.selectExpr("column_name", "missing_percentage", "is_sparse")


def sparse_columns_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Profile null rates by country, flagging columns that are too sparse for that country's reports."""
    return profiling.missing_profile(
        _read_layoffs_history(spark, source),
        rules.profiled_columns("event_date"),
        by=["country"],
    )


def missingness_dependence(spark: SparkSession, source: str) -> DataFrame:
    """Test whether missingness in the measure columns depends on stage, country or industry."""
    measures = [*rules.MEASURES, "funds_raised_millions"]
    return profiling.missingness_dependence(
        _read_layoffs_history(spark, source), measures, ["stage", "country", "industry"]
    )


def donor_pairs(spark: SparkSession, source: str) -> DataFrame:
    """List imputation candidates for each raw row with a missing industry."""
    return layoff_audits.industry_donors(_read_layoffs_raw(spark, source))


def date_donor_pairs(spark: SparkSession, source: str) -> DataFrame:
    """List imputation candidates for historical events with a null date."""
    return layoff_audits.date_donors(_read_layoffs_history(spark, source))


def hot_deck_dates(spark: SparkSession, source: str) -> DataFrame:
    """Impute null dates in historical events when the matching donor rows agree on a single date."""
    return impute_unambiguous(
        _read_layoffs_history(spark, source),
        rules.DATE_DONOR_KEYS,
        "event_date",
        "date_status",
    )


def layoffs_quality_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw layoff rows that fail each data quality check."""
    return layoff_audits.quality_scorecard(_read_layoffs_raw(spark, source))


def distinct_pairs(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct (country, location) pairs."""
    return layoff_audits.locations_by_country(_read_layoffs_history(spark, source))


def location_country_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find locations that are recorded under more than one country."""
    return layoff_audits.location_country_conflicts(
        _read_layoffs_history(spark, source)
    )


def garbled_locations(spark: SparkSession, source: str) -> DataFrame:
    """Find locations with encoding errors (mojibake) not covered by ``location_fixes`` and propose corrections."""
    return layoff_audits.garbled_locations(
        _read_layoffs_raw(spark, source), read_table(spark, source, "location_fixes")
    )
