"""Jobs that clean raw layoff data and generate reports."""

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from tablewash.functions.dates import parse_date_us
from tablewash.operators.grouping import partial_agg_exprs
from tablewash.operators.parallelism import spread
from tablewash.operators.profiling import null_count_measures, profile_from_counts
from tablewash.operators.reshaping import union_with_label
from tablewash.operators.schema import require_parseable
from tablewash.plans import layoff_audits, layoff_reports
from tablewash.plans import layoff_cleaning as rules
from tablewash.sources.files import Folder
from tablewash.sources.scratch import materialize
from tablewash.sources.store import Store, Update
from tablewash.sources.tables import read_validated, table_paths

CLEAN_TABLE = "layoffs_clean"
DATE_CHECK_TABLE = "layoffs_date_check"
_CLEANING_INPUT_TABLES = ("layoffs_raw", "industry_overrides", "location_fixes")


def read_corrections(spark: SparkSession, source: str) -> rules.Corrections:
    return rules.Corrections(
        read_validated(spark, source, "industry_overrides"),
        read_validated(spark, source, "location_fixes"),
    )


def _observation_to_df(
    spark: SparkSession, observation: Observation, names: Iterable[str]
) -> DataFrame:
    """Return observed counts as a single row, defaulting to 0 because Spark reports no metrics for an empty plan."""
    return spark.sql(
        f"SELECT {', '.join(f'{observation.get.get(name, 0)}L AS {name}' for name in names)}"
    )


def write_clean(
    update: Update,
    raw_df: DataFrame,
    corrections: rules.Corrections,
    date_in_key: bool,
    strict_dates: bool,
) -> DataFrame:
    """Write the output tables of ``clean_layoffs`` and return the cleaned DataFrame.

    Row counts and null rates are collected as observed metrics during the writes to avoid extra scans.
    """
    spark = raw_df.sparkSession
    staging_observation = Observation()
    dedup_observation = Observation()
    staged_df = update.replace(
        "layoffs_staging",
        spread(raw_df).observe(staging_observation, count("*").alias("total_rows")),
    )
    deduplicated_df = rules.deduplicate(staged_df, date_in_key)
    update.notes.pop(DATE_CHECK_TABLE, None)
    if strict_dates:
        deduplicated_df = materialize(deduplicated_df)
        update.notes[DATE_CHECK_TABLE] = require_parseable(
            deduplicated_df, "date_text", parse_date_us("date_text")
        )._asdict()

    profiled_cols = rules.profiled_columns("event_date")
    metric_exprs = map(expr, partial_agg_exprs(null_count_measures(profiled_cols)))
    standardized_df = rules.standardize(deduplicated_df).observe(
        dedup_observation, *metric_exprs
    )
    standardized_df = rules.materialize_standardized(standardized_df)
    null_counts_df = _observation_to_df(
        spark, dedup_observation, null_count_measures(profiled_cols)
    )
    counts = {
        "staged": _observation_to_df(spark, staging_observation, ["total_rows"]),
        "deduplicated": null_counts_df.select("total_rows"),
    }
    update.replace_all(
        {
            CLEAN_TABLE: rules.complete(standardized_df, corrections),
            "row_counts": union_with_label(counts, "step").withColumnRenamed(
                "total_rows", "row_count"
            ),
            "layoffs_unreadable_dates": rules.find_unparseable_dates(staged_df),
            "missing_profile": profile_from_counts(null_counts_df, profiled_cols),
        }
    )
    return update.read(CLEAN_TABLE)


def clean_layoffs(
    spark: SparkSession,
    source: str,
    target: str,
    date_in_key: bool = False,
    strict_dates: bool = False,
) -> Store:
    """Clean ``layoffs_raw`` into ``layoffs_clean``.

    Also writes a staging copy, row counts before and after deduplication, rows with unparseable dates, and
    per-column null rates computed before rows with no layoff metrics are dropped. With ``strict_dates``,
    the job fails without publishing anything if an unparseable date remains after deduplication.
    """
    raw_df = read_validated(spark, source, "layoffs_raw")
    corrections = read_corrections(spark, source)
    store = Store(spark, target)
    with store.update() as update:
        write_clean(update, raw_df, corrections, date_in_key, strict_dates)
    return store


def report_layoffs(spark: SparkSession, source: str, target: str) -> Store:
    """Write the eight standard reports on ``layoffs_history``."""
    events_df = read_validated(spark, source, "layoffs_history")
    store = Store(spark, target)
    with store.update() as update:
        update.replace_all(layoff_reports.standard_reports(events_df))
    return store


def clean_and_report(
    spark: SparkSession,
    source: str,
    target: str,
    date_in_key: bool = False,
    strict_dates: bool = False,
) -> Store:
    """Clean ``layoffs_raw`` and atomically publish the cleaned table with its eight standard reports."""
    raw_df = read_validated(spark, source, "layoffs_raw")
    corrections = read_corrections(spark, source)
    store = Store(spark, target)
    with store.update() as update:
        clean_df = write_clean(update, raw_df, corrections, date_in_key, strict_dates)
        update.replace_all(layoff_reports.standard_reports(clean_df))
    return store


def log_changes(spark: SparkSession, source: str, target: str) -> Store:
    """Write ``change_log``, an audit trail of the deletions and updates made when cleaning ``layoffs_raw``."""
    raw_df = read_validated(spark, source, "layoffs_raw")
    corrections = read_corrections(spark, source)
    store = Store(spark, target)
    with store.update() as update:
        update.replace("change_log", layoff_audits.change_log(raw_df, corrections))
    return store


STAGE_TABLES = {
    "staged": "layoffs_staging",
    "deduplicated": "layoffs_deduplicated",
    "standardized": "layoffs_standardized",
    "imputed": "layoffs_imputed",
    "published": CLEAN_TABLE,
}
"""Output table for each stage of ``clean_in_stages``, in execution order."""


def clean_in_stages(
    spark: SparkSession, source: str, target: str, stop_after: str | None = None
) -> Store:
    """Clean ``layoffs_raw`` in five checkpointed stages, resuming after the last completed stage.

    Each stage's output is committed atomically with its completion marker, so partial output is never read.
    Checkpoints are invalidated when the input files change.
    """
    if stop_after not in (None, *STAGE_TABLES):
        raise ValueError(
            f"unknown stage {stop_after!r}; the stages are {list(STAGE_TABLES)}"
        )
    df = read_validated(spark, source, "layoffs_raw")
    corrections = read_corrections(spark, source)
    transforms: dict[str, Callable[[DataFrame], DataFrame]] = {
        "staged": spread,
        "deduplicated": rules.deduplicate,
        "standardized": rules.standardize,
        "imputed": lambda standardized_df: rules.fill_industries(
            standardized_df, corrections
        ),
        "published": lambda imputed_df: rules.finish(imputed_df, corrections),
    }
    signatures = [
        Folder(spark, path).stamp()
        for name in _CLEANING_INPUT_TABLES
        for path in table_paths(spark, source, name)
    ]
    input_hash = hashlib.sha256(repr(signatures).encode()).hexdigest()

    store = Store(spark, target)
    row_counts = (
        dict(store.notes["stages"]) if store.notes.get("inputs") == input_hash else {}
    )
    for stage, table in STAGE_TABLES.items():
        if stage not in row_counts:
            with store.update() as update:
                row_counts[stage] = update.replace(table, transforms[stage](df)).count()
                update.notes.update(inputs=input_hash, stages=dict(row_counts))
        if stage == stop_after:
            break
        df = store.read(table)
    return store


def describe_stages(store: Store) -> DataFrame:
    """Return one summary row per completed stage of ``clean_in_stages``, computed from its stored output."""
    summaries = {
        stage: store.read(table).selectExpr(
            f"{stage_no} AS stage_no",
            "count(*) AS row_count",
            "count_if(industry IS NULL) AS null_industries",
            "sum(total_laid_off) AS total_layoffs",
        )
        for stage_no, (stage, table) in enumerate(STAGE_TABLES.items(), 1)
        if stage in store.notes["stages"]
    }
    return union_with_label(summaries, "stage_name").selectExpr(
        "stage_no",
        "stage_name",
        "row_count",
        "coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS rows_removed",
        "null_industries",
        "total_layoffs",
    )
