"""Jobs that prepare, report on and upsert retail transactions."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.functions.dates import parse_date_iso
from tablewash.operators.profiling import distinct_values
from tablewash.operators.schema import validate_columns, require_parseable
from tablewash.plans import retail_audits, retail_reports
from tablewash.plans import retail_preparation as rules
from tablewash.sources.store import MergedTable, Store, Update
from tablewash.sources.tables import TABLES, read_validated

PREPARED_TABLE = "retail_prepared"
DATE_CHECK_TABLE = "retail_date_check"
CURRENT_TRANSACTIONS = MergedTable("transaction_versions", rules.latest_versions)


def write_prepared(update: Update, raw_df: DataFrame, strict_dates: bool) -> DataFrame:
    """Write the output tables of ``prepare_retail`` and return the prepared DataFrame."""
    update.notes.pop(DATE_CHECK_TABLE, None)
    if strict_dates:
        update.notes[DATE_CHECK_TABLE] = require_parseable(
            raw_df, "date_text", parse_date_iso("date_text")
        )._asdict()
    update.replace_all(
        {
            PREPARED_TABLE: rules.prepare(raw_df),
            "retail_unreadable_dates": rules.find_unparseable_dates(raw_df),
        }
    )
    return update.read(PREPARED_TABLE)


def prepare_retail(
    spark: SparkSession, source: str, target: str, strict_dates: bool = False
) -> Store:
    """Transform ``retail_raw`` into ``retail_prepared`` and report rows with unparseable dates.

    With ``strict_dates``, any unparseable date fails the job and nothing is published.
    """
    raw_df = read_validated(spark, source, "retail_raw")
    store = Store(spark, target)
    with store.update() as update:
        write_prepared(update, raw_df, strict_dates)
    return store


def report_retail(
    spark: SparkSession, source: str, target: str, strict_dates: bool = False
) -> Store:
    """Prepare ``retail_raw`` and write distinct categorical values, mismatched totals and the 13 standard reports."""
    raw_df = read_validated(spark, source, "retail_raw")
    store = Store(spark, target)
    with store.update() as update:
        prepared_df = write_prepared(update, raw_df, strict_dates)
        update.replace_all(
            {
                "distinct_values": distinct_values(
                    prepared_df, ["gender", rules.CATEGORY]
                ),
                "mismatched_totals": retail_audits.mismatched_totals(prepared_df),
                **retail_reports.standard_reports(prepared_df),
            }
        )
    return store


def restrict_age_groups(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> Store:
    """Write ``age_groups`` and record how many rows match no declared group. With ``strict``, fail on any such row."""
    raw_df = read_validated(spark, source, "retail_raw")
    store = Store(spark, target)
    with store.update() as update:
        age_groups_df = update.replace(
            "age_groups", rules.declared_age_groups(raw_df, strict)
        )
        update.notes["rows_outside_age_groups"] = age_groups_df.filter(
            "age_group IS NULL"
        ).count()
    return store


def upsert_load(store: Store, batch_df: DataFrame, load_id: str) -> None:
    """Upsert a batch into ``CURRENT_TRANSACTIONS`` and quarantine rows with a null transaction ID.

    A ``load_id`` that has already been processed is skipped. Batches may arrive out of order.
    """
    validate_columns(batch_df, TABLES["retail_raw"], f"load {load_id}")
    if load_id in store.notes.get("loads", []):
        return
    with store.update() as update:
        update.merge(CURRENT_TRANSACTIONS, rules.latest_versions(batch_df))
        update.append("without_id", batch_df.filter("transaction_id IS NULL"))
        update.compact()
        update.notes.setdefault("loads", []).append(load_id)


def upsert_transactions(
    spark: SparkSession, source: str, target: str, load_id: str
) -> Store:
    """Upsert ``retail_raw`` into the current transactions table as a single batch."""
    store = Store(spark, target)
    upsert_load(store, read_validated(spark, source, "retail_raw"), load_id)
    return store
