"""Jobs that write and report on repaired copies of the layoff history table. The original is never modified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewash.functions import fractions
from tablewash.operators.parallelism import run_concurrently
from tablewash.plans import company_identity, layoff_repairs, layoff_reports
from tablewash.sources.scratch import materialize
from tablewash.sources.store import Store
from tablewash.sources.tables import read_validated

FRACTIONS_TABLE = "layoffs_with_fractions"
REPAIRED_TABLE = "layoffs_repaired"
INFLATION_TABLE = "name_inflation"


def _count_rows_by_status(
    df: DataFrame, status_col: str, statuses: Sequence[str]
) -> dict[str, int]:
    return dict.fromkeys(statuses, 0) | dict(df.groupBy(status_col).count().collect())


def type_percentages(spark: SparkSession, source: str, target: str) -> Store:
    """Copy ``layoffs_history`` with percentage strings parsed as fractions, and record row counts by status."""
    events_df = read_validated(spark, source, "layoffs_history")
    store = Store(spark, target)
    with store.update() as update:
        parsed_df = update.replace(
            FRACTIONS_TABLE, layoff_repairs.type_percentages(events_df)
        )
        update.notes["percentage_status"] = _count_rows_by_status(
            parsed_df, "percentage_status", fractions.FRACTION_STATUSES
        )
    return store


def repair_countries(spark: SparkSession, source: str, target: str) -> Store:
    """Copy ``layoffs_history`` with each location's most common country, logging changes to ``country_changes``."""
    events_df = read_validated(spark, source, "layoffs_history")
    store = Store(spark, target)
    with store.update() as update:
        repaired_df = update.replace(
            REPAIRED_TABLE, layoff_repairs.repair_countries(events_df)
        )
        changes_df = repaired_df.filter("country_status = 'repaired'").drop(
            "country_status"
        )
        update.replace(
            "country_changes", changes_df.withColumnRenamed("country", "new_country")
        )
        update.notes["country_status"] = _count_rows_by_status(
            repaired_df, "country_status", layoff_repairs.COUNTRY_STATUSES
        )
    return store


def read_name_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Union the raw and historical events, selecting the columns used for company entity resolution."""
    raw_df, history_df = (
        read_validated(spark, source, name).selectExpr(
            *company_identity.EVIDENCE_COLUMNS
        )
        for name in ("layoffs_raw", "layoffs_history")
    )
    return raw_df.union(history_df)


def report_by_identity(spark: SparkSession, source: str, target: str) -> Store:
    """Write the company reports on ``layoffs_history`` with aliases resolved to canonical company names.

    Reports are published as ``resolved_REPORT``, along with the ``company_identities`` mapping they use.
    ``name_inflation`` gives the percentage by which each metric is overstated without entity resolution.
    """
    events_df = read_validated(spark, source, "layoffs_history")
    evidence_df = read_name_evidence(spark, source)

    def build_unresolved_reports() -> tuple[DataFrame, dict[str, DataFrame]]:
        company_totals_df = materialize(layoff_reports.company_totals(events_df))
        return company_totals_df, layoff_reports.company_reports(company_totals_df)

    store = Store(spark, target)
    with store.update() as update:
        (totals_df, unresolved_reports), identities_df = run_concurrently(
            spark,
            build_unresolved_reports,
            lambda: update.replace(
                "company_identities", company_identity.resolve_identities(evidence_df)
            ),
        )
        canonical_df = layoff_repairs.canonicalize_company_names(
            totals_df, identities_df
        )
        reports, ranks_df = run_concurrently(
            spark,
            lambda: layoff_reports.company_reports(canonical_df),
            lambda: layoff_reports.company_layoff_rank(canonical_df),
        )
        reports["company_layoff_rank"] = ranks_df
        update.replace_all(
            {f"resolved_{name}": report_df for name, report_df in reports.items()}
        )
        resolved_reports = {
            name: update.read(f"resolved_{name}") for name in unresolved_reports
        }
        update.replace(
            INFLATION_TABLE,
            layoff_reports.compute_overstatement(unresolved_reports, resolved_reports),
        )
    return store
