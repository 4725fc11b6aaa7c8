"""Streaming jobs for imported retail transactions.

Late rows are never dropped, and results are independent of arrival order, batch boundaries and restarts.
Each job takes a stream of ``retail_raw`` and a target folder; see ``runner.run_stream`` for ``interval``.
"""

from pyspark.sql import DataFrame

from tablewash.functions.matching import match_key
from tablewash.operators.grouping import aggregate
from tablewash.plans.retail_audits import DIFFERENCE, MISMATCHED, UNCHECKED
from tablewash.sources.store import MergedTable, Store, Update
from tablewash.streaming.runner import run_stream


def _aggregate_by_day(tallies: DataFrame) -> DataFrame:
    sum_exprs = [
        f"sum({name}) AS {name}" for name in ("row_count", "unchecked", "mismatched")
    ]
    return aggregate(
        tallies,
        ["load_date"],
        *sum_exprs,
        "cast(sum(net_difference) AS decimal(38, 2)) AS net_difference",
    )


_DAILY_TOTALS = MergedTable("daily_tally", _aggregate_by_day, max_parts=1)


def check_totals_stream(
    raw: DataFrame, target: str, interval: str | None = None
) -> Store:
    """Append transactions with an incorrect total to ``mismatched_totals``, and update ``daily_tally`` by load date."""

    def write_batch(update: Update, batch: DataFrame) -> None:
        metrics = batch.selectExpr(
            "date(loaded_at) AS load_date",
            "1 AS row_count",
            f"if({UNCHECKED}, 1, 0) AS unchecked",
            f"if({MISMATCHED}, 1, 0) AS mismatched",
            f"if({MISMATCHED}, {DIFFERENCE}, 0) AS net_difference",
        )
        update.merge(_DAILY_TOTALS, _aggregate_by_day(metrics))
        update.append("mismatched_totals", batch.filter(MISMATCHED))

    return run_stream(raw, target, write_batch, interval=interval)


def _aggregate_by_customer(changes: DataFrame) -> DataFrame:
    return aggregate(
        changes,
        ["customer_key"],
        "min(customer_id) AS customer_id",
        "sum(num_of_transactions) AS num_of_transactions",
        "min(first_loaded_at) AS first_loaded_at",
        "max(last_loaded_at) AS last_loaded_at",
    )


_CUSTOMERS = MergedTable("customer_changes", _aggregate_by_customer)


def repeat_buyers_stream(
    raw: DataFrame, target: str, interval: str | None = None
) -> Store:
    """Count distinct transactions per customer, so that redeliveries count once. Read with ``current_repeat_buyers``.

    State is keyed by customer and transaction, which spreads hot keys such as the walk-in customer across
    the cluster. A transaction is counted only in the first batch that contains it.
    """
    with_ids = raw.filter("customer_id IS NOT NULL AND transaction_id IS NOT NULL")
    transactions = aggregate(
        with_ids.selectExpr("*", "current_timestamp() AS batch_time"),
        [match_key("customer_id").alias("customer_key"), "transaction_id"],
        "min(customer_id) AS customer_id",
        "if(min(batch_time) = max(batch_time), 1, 0) AS num_of_transactions",
        "min(loaded_at) AS first_loaded_at",
        "max(loaded_at) AS last_loaded_at",
    )

    def write_batch(update: Update, changes: DataFrame) -> None:
        update.merge(_CUSTOMERS, _aggregate_by_customer(changes))

    return run_stream(transactions, target, write_batch, "update", interval)


def current_repeat_buyers(store: Store) -> DataFrame:
    """Return the customers for whom ``repeat_buyers_stream`` has seen more than one transaction."""
    return _CUSTOMERS.read(store).filter("num_of_transactions > 1").drop("customer_key")
