"""Streaming retail job: upsert delivered lines into the stored transactions and update revenue per category.

The report is maintained incrementally. Each batch subtracts the versions it replaces from the running totals and
adds the new ones. Totals are keyed by exact category spelling, so a spelling is dropped once it has no rows left.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewash.functions.numbers import percent_of_total
from tablewash.jobs.ingest import RETAIL_CSV
from tablewash.operators.grouping import aggregate, combine_groups, total
from tablewash.operators.joins import lookup_join
from tablewash.operators.parallelism import run_concurrently
from tablewash.plans.retail_audits import MISMATCHED
from tablewash.plans.retail_preparation import latest_versions
from tablewash.sources.csv_files import LOADED, parse_lines
from tablewash.sources.scratch import materialize
from tablewash.sources.store import MergedTable, Store, Update
from tablewash.streaming.runner import run_stream

REPORT_TABLE = "category_revenue"
QUARANTINE_TABLE = "line_quarantine"
TRANSACTIONS = MergedTable("delivered_versions", partial(latest_versions, by="line_id"))
"""The current transactions. ``line_id`` is null for those that no delivered line has replaced."""

# Each transaction's contribution to the running totals of its category.
_METRIC_EXPRS = {
    "num_of_transactions": "1",
    "delivered": "int(line_id IS NOT NULL)",
    "mismatched": f"if({MISMATCHED}, 1, 0)",
    "priced": "int(total_amount IS NOT NULL)",
    "total": "cast(coalesce(total_amount, 0) AS decimal(28, 2))",
}


def _select_signed_metrics(transactions: DataFrame, sign: str = "+") -> DataFrame:
    return transactions.selectExpr(
        "product_category",
        *[f"{sign}{expr} AS {name}" for name, expr in _METRIC_EXPRS.items()],
    )


def _sum_metrics(metrics: DataFrame) -> DataFrame:
    return aggregate(
        metrics,
        ["product_category"],
        *[f"sum({name}) AS {name}" for name in _METRIC_EXPRS],
    )


def _write_report(update: Update, metrics: DataFrame) -> None:
    sums = update.replace(
        "category_sums", _sum_metrics(metrics).filter("num_of_transactions > 0")
    )
    categories = combine_groups(
        sums, ["product_category"], [], {name: total(name) for name in _METRIC_EXPRS}
    )
    report = categories.selectExpr(
        "product_category",
        "num_of_transactions",
        "delivered",
        "mismatched",
        "if(priced > 0, total, NULL) AS total",
    )
    update.replace(
        REPORT_TABLE, report.withColumn("percentage", percent_of_total("total", 2))
    )


def _initialize_tables(update: Update, stored: DataFrame) -> None:
    """Write the initial tables, sorting transactions by id so that a batch can skip files outside its id range."""
    current = (
        latest_versions(stored)
        .drop("loaded_at")
        .withColumn("line_id", lit(None).cast("bigint"))
    )
    update.replace_all(
        {
            TRANSACTIONS.name: current.orderBy("transaction_id"),
            "without_id": stored.filter("transaction_id IS NULL"),
        }
    )
    _write_report(update, _select_signed_metrics(update.read(TRANSACTIONS.name)))


def _lookup_stored_versions(update: Update, incoming: DataFrame) -> DataFrame:
    """Return the currently stored version of each incoming transaction, if any."""
    ids = incoming.select("transaction_id")
    min_id, max_id = ids.selectExpr(
        "min(transaction_id)", "max(transaction_id)"
    ).first()
    in_range = update.read(TRANSACTIONS.name).filter(
        col("transaction_id").between(min_id, max_id)
    )
    return TRANSACTIONS.merge(
        lookup_join(in_range, ids, ["transaction_id"], "left_semi")
    )


def _write_batch(update: Update, lines: DataFrame) -> None:
    parsed = parse_lines(lines, RETAIL_CSV)
    parsed = materialize(
        parsed.withColumn(
            "line_text", F.expr("if(transaction_id IS NULL, line_text, NULL)")
        )
    )
    quarantined = parsed.filter("transaction_id IS NULL").selectExpr(
        *lines.columns, f"if(status = '{LOADED}', 'no_id', status) AS reason"
    )
    incoming = materialize(TRANSACTIONS.merge(parsed))
    before = materialize(_lookup_stored_versions(update, incoming))
    after = TRANSACTIONS.merge(before.union(incoming))
    metrics = (
        update.read("category_sums")
        .union(_select_signed_metrics(before, "-"))
        .union(_select_signed_metrics(after))
    )
    run_concurrently(
        lines.sparkSession,
        lambda: update.merge(TRANSACTIONS, incoming),
        lambda: update.append(QUARANTINE_TABLE, quarantined),
        lambda: _write_report(update, metrics),
    )


def retail_deliveries_stream(
    lines: DataFrame, target: str, stored: DataFrame, interval: str | None = None
) -> Store:
    """Incrementally update ``TRANSACTIONS`` and ``category_revenue`` from a stream of ``retail_lines``.

    A new target is seeded with the latest version of each transaction in ``stored``, a ``retail_raw`` table. The line
    with the highest ``line_id`` then replaces the whole transaction, regardless of arrival order. Malformed lines and
    lines without an id go to ``line_quarantine``. Fields are parsed by position, as a header may arrive after its lines.
    """
    store = Store(lines.sparkSession, target)
    if TRANSACTIONS.name not in store.names:
        with store.update() as update:
            _initialize_tables(update, stored)
    return run_stream(lines, target, _write_batch, interval=interval)
