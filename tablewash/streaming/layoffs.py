"""Streaming jobs for imported layoff rows.

Late rows are never dropped, and results are independent of arrival order, batch boundaries and restarts.
Each job takes a stream of ``layoffs_raw`` and a target folder; see ``runner.run_stream`` for ``interval``.
"""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit, pmod, xxhash64

from tablewash.functions.conditions import all_not_null, all_null
from tablewash.functions.dates import month_key, parse_date_us
from tablewash.functions.numbers import percent_of_total
from tablewash.functions.text import blank_to_null
from tablewash.operators.duplicates import GROUP, with_group_key
from tablewash.operators.grouping import aggregate
from tablewash.operators.joins import lookup_join
from tablewash.operators.rewrites import drop_rows_all_null, trim_columns
from tablewash.plans import layoff_cleaning as rules
from tablewash.sources.scratch import materialize
from tablewash.sources.store import MergedTable, Store, Update
from tablewash.streaming.runner import run_stream


def standardize_stream(
    raw: DataFrame,
    target: str,
    corrections: rules.Corrections,
    interval: str | None = None,
) -> Store:
    """Append standardized, corrected rows to ``layoffs_standardized``.

    Rows with neither a head count nor a percentage are quarantined in ``without_measure``.
    """

    def write_batch(update: Update, batch: DataFrame) -> None:
        with_measure = drop_rows_all_null(batch, rules.MEASURES).drop("loaded_at")
        update.append_all(
            {
                "layoffs_standardized": corrections.apply(
                    rules.standardize(with_measure)
                ),
                "without_measure": batch.filter(all_null(rules.MEASURES)),
            }
        )

    return run_stream(raw, target, write_batch, interval=interval)


def _get_latest_groups(changes: DataFrame) -> DataFrame:
    return aggregate(
        changes, [GROUP], "max_by(first, copies) AS first", "max(copies) AS copies"
    )


_GROUPS = MergedTable("group_changes", _get_latest_groups)


def deduplicate_stream(
    raw: DataFrame, target: str, interval: str | None = None
) -> Store:
    """Deduplicate rows, keeping the lowest ``src_id`` regardless of arrival order. Read with ``unique_events``.

    The state holds one row per duplicate group, and each batch writes only the groups it updates.
    """
    first_row_expr = (
        f"min_by(struct({', '.join(rules.EVENT_COLUMNS)}), src_id) AS first"
    )
    groups = aggregate(
        with_group_key(raw, rules.DUPLICATE_KEYS),
        [GROUP],
        first_row_expr,
        "count(*) AS copies",
    )
    return run_stream(
        groups,
        target,
        lambda update, changes: update.merge(_GROUPS, changes),
        "update",
        interval,
    )


def unique_events(store: Store) -> DataFrame:
    """Return the deduplicated output of ``deduplicate_stream``, with each row's occurrence count in ``copies``."""
    return _GROUPS.read(store).selectExpr("first.*", "copies")


FILLS_TABLE = "industry_fills"
_FILL_KEY = [GROUP, "src_id", "company", "location"]
_FOLDERS_PER_BUCKET = 8


def _build_backfill_stream(raw: DataFrame) -> DataFrame:
    """Union the rows missing an industry with each updated key's fill candidate (``offer``), its minimum industry.

    Candidates come from keyed state. ``revises`` is true if the candidate first arrived in the current batch
    and the key has rows to backfill.
    """
    keys = rules.INDUSTRY_DONOR_KEYS
    df = with_group_key(trim_columns(raw, [*keys, "industry"]), keys).withColumn(
        "industry", blank_to_null("industry")
    )
    keyed = df.filter(all_not_null(keys)).withColumn("since", current_timestamp())
    min_industry_expr = (
        "min(struct(industry, since)) FILTER (WHERE industry IS NOT NULL) AS best"
    )
    state = aggregate(
        keyed, [GROUP], min_industry_expr, "bool_or(industry IS NULL) AS awaited"
    )
    candidates = state.selectExpr(
        GROUP,
        "best.industry AS offer",
        "(awaited AND best.since = current_timestamp()) IS TRUE AS revises",
        "awaited",
    )
    missing_industry = df.filter("industry IS NULL").select(*_FILL_KEY)
    return missing_industry.unionByName(
        candidates.filter("awaited").drop("awaited"), allowMissingColumns=True
    )


def _backfill_batch(update: Update, batch: DataFrame, buckets: int) -> None:
    bucket = pmod(
        xxhash64(GROUP), lit(update.notes.setdefault("buckets", buckets))
    ).cast("string")
    batch = materialize(batch)
    candidates = batch.filter("offer IS NOT NULL")
    rows_to_fill = batch.filter("revises IS NULL").selectExpr(
        *_FILL_KEY, "string(NULL) AS filled_industry"
    )

    folder_counts = Counter(update.partitions(FILLS_TABLE))
    stale_buckets = {
        name
        for (name,) in candidates.filter("revises").select(bucket).distinct().collect()
    }
    to_rewrite = {
        name
        for name, count in folder_counts.items()
        if name in stale_buckets or count >= _FOLDERS_PER_BUCKET
    }
    if to_rewrite:
        rows_to_fill = rows_to_fill.union(update.read(FILLS_TABLE, to_rewrite))
    fills = lookup_join(rows_to_fill, candidates.select(GROUP, "offer"), [GROUP])
    fills = fills.selectExpr(
        *_FILL_KEY, "coalesce(offer, filled_industry) AS filled_industry"
    )
    update.write_partitions(FILLS_TABLE, fills, bucket, replacing=to_rewrite)


def backfill_industry_stream(
    raw: DataFrame, target: str, interval: str | None = None, buckets: int = 32
) -> Store:
    """Backfill missing industries with the minimum for the same company and location. Read with ``industry_fills``.

    The minimum industry per key is kept in Spark's state store. The rows to fill are kept in a table instead, so
    that a large company's rows do not accumulate in a single state value. That table is hash-partitioned by key,
    and a batch reads only the buckets in which a later donor row changes fill values. ``buckets`` is fixed on a
    target's first run; choose it for the size that the table will reach.
    """
    return run_stream(
        _build_backfill_stream(raw),
        target,
        partial(_backfill_batch, buckets=buckets),
        "update",
        interval,
    )


def industry_fills(store: Store) -> DataFrame:
    """Return the current fill value for every row that ``backfill_industry_stream`` has seen without an industry."""
    return store.read(FILLS_TABLE).drop(GROUP)


def monthly_share_stream(
    raw: DataFrame, target: str, late_after_days: int = 7, interval: str | None = None
) -> Store:
    """Maintain ``layoff_share_by_month``. Late records count toward their event month and its ``late_events``."""
    events = raw.withColumn("event_date", parse_date_us("date_text"))
    monthly_totals = aggregate(
        events.selectExpr("*", "trunc(event_date, 'month') AS month"),
        ["month"],
        "count(*) AS num_of_events",
        f"count_if(datediff(date(loaded_at), event_date) > {late_after_days:d}) AS late_events",
        "sum(total_laid_off) AS total_layoffs",
    )

    def write_batch(update: Update, all_months: DataFrame) -> None:
        report = all_months.filter("month IS NOT NULL").withColumns(
            {
                "month": month_key("month"),
                "percentage": percent_of_total("total_layoffs", 0),
            }
        )
        update.replace(
            "layoff_share_by_month", report.withColumnRenamed("month", "the_month_year")
        )

    return run_stream(monthly_totals, target, write_batch, "complete", interval)
