"""Retail jobs, data quality checks and reports. Business rules are defined in the ``plans.retail_*`` modules."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs import retail as jobs
from tablewash.operators.reshaping import stack_reports
from tablewash.plans import retail_audits as audits
from tablewash.plans import retail_reports as reports
from tablewash.plans.retail_preparation import prepare
from tablewash.sources.scratch import new_scratch_path
from tablewash.sources.store import Store
from tablewash.sources.tables import read_table

_LOAD_FILTERS = {
    "mornings": "hour(loaded_at) < 12",
    "afternoons": "hour(loaded_at) >= 12",
}


def _read_retail_raw(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "retail_raw")


def _read_sales(spark: SparkSession, source: str) -> DataFrame:
    return reports.with_sales_measures(prepare(_read_retail_raw(spark, source)))


def prepare_retail(spark: SparkSession, source: str) -> DataFrame:
    """Run the preparation job and return the prepared table."""
    return jobs.prepare_retail(spark, source, new_scratch_path(spark)).read(
        jobs.PREPARED_TABLE
    )


def retail_report_job(spark: SparkSession, source: str) -> DataFrame:
    """Run the retail report job and unpivot the metrics of all thirteen reports into one DataFrame."""
    store = jobs.report_retail(spark, source, new_scratch_path(spark))
    report_dfs = {name: store.read(name) for name in reports.STANDARD_REPORTS}
    return stack_reports(
        report_dfs, reports.LABEL_COLUMNS, ["label_1", "label_2"], "double"
    )


def upsert_retail_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the raw data in two loads with overlapping time ranges and return the latest row per transaction."""
    raw_df = _read_retail_raw(spark, source)
    store = Store(spark, new_scratch_path(spark))
    for load_id, load_filter in _LOAD_FILTERS.items():
        jobs.upsert_load(store, raw_df.filter(load_filter), load_id)
    return jobs.CURRENT_TRANSACTIONS.read(store)


def enum_column(spark: SparkSession, source: str) -> DataFrame:
    """Return each transaction's age group, or null if it is not one of the allowed values."""
    return jobs.restrict_age_groups(spark, source, new_scratch_path(spark)).read(
        "age_groups"
    )


def check_product(spark: SparkSession, source: str) -> DataFrame:
    """Return transactions whose total does not match quantity times price."""
    return audits.mismatched_totals(_read_retail_raw(spark, source))


def retail_quality_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw transactions that fail each data quality check."""
    return audits.quality_scorecard(_read_retail_raw(spark, source))


def customer_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Return customers with conflicting gender or age values across transactions."""
    return audits.customer_conflicts(_read_retail_raw(spark, source))


def repeat_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Return customers with more than one transaction."""
    return reports.repeat_buyers(_read_retail_raw(spark, source))


def retail_segment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate transactions, customers and revenue by category, gender and age group, with subtotals."""
    return reports.segment_summary(prepare(_read_retail_raw(spark, source)))


def age_range(spark: SparkSession, source: str) -> DataFrame:
    """Return the minimum, maximum and range of customer ages."""
    return reports.age_range(_read_sales(spark, source))


def gender_share(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of transactions by gender."""
    return reports.gender_share(_read_sales(spark, source))


def category_gender_share_all(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of transactions by gender within each category, including nulls."""
    return reports.category_gender_share_all(_read_sales(spark, source))


def category_gender_share(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of transactions by gender within each category, excluding nulls."""
    return reports.category_gender_share(_read_sales(spark, source))


def category_gender_avg_share(spark: SparkSession, source: str) -> DataFrame:
    """Compare average spend by gender within each category."""
    return reports.category_gender_avg_share(_read_sales(spark, source))


def gender_avg_share(spark: SparkSession, source: str) -> DataFrame:
    """Compare average spend by gender."""
    return reports.gender_avg_share(_read_sales(spark, source))


def age_group_share(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of transactions by age group."""
    return reports.age_group_share(_read_sales(spark, source))


def age_group_avg_share(spark: SparkSession, source: str) -> DataFrame:
    """Compare average spend by age group."""
    return reports.age_group_avg_share(_read_sales(spark, source))


def age_gender_avg_share(spark: SparkSession, source: str) -> DataFrame:
    """Compare average spend by gender within each age group."""
    return reports.age_gender_avg_share(_read_sales(spark, source))


def quantity_gender_share(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of transactions by gender for each purchase quantity."""
    return reports.quantity_gender_share(_read_sales(spark, source))


def quantity_age_group_share(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of transactions by age group for each purchase quantity."""
    return reports.quantity_age_group_share(_read_sales(spark, source))


def category_revenue_share(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of revenue by category."""
    return reports.category_revenue_share(_read_sales(spark, source))


def category_revenue_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of revenue by category within each month."""
    return reports.category_revenue_by_month(_read_sales(spark, source))
