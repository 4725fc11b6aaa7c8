"""Incremental job that ingests new layoff files and refreshes the history table and its reports."""

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs.history import HISTORY_TABLE, open_history, write_merge
from tablewash.jobs.ingest import LAYOFFS_CSV, filter_new_lines, write_lines
from tablewash.jobs.layoffs import read_corrections
from tablewash.plans.layoff_cleaning import EVENT_COLUMNS, clean
from tablewash.plans.layoff_reports import (
    STANDARD_REPORTS,
    compare_report_metrics,
    standard_reports,
)
from tablewash.sources.scratch import materialize
from tablewash.sources.store import Store, Update
from tablewash.sources.tables import read_validated

MOVEMENTS_TABLE = "report_movements"
# Use separate tables so that files ingested by a load-only job are not treated as already merged.
_DELIVERY_LAYOUT = replace(LAYOFFS_CSV, name="delivery")


def _compute_report_version(tables: Store | Update) -> str:
    """Return a hash that changes whenever any job rewrites the history table or one of its reports."""
    paths = [
        tables.paths(name)
        for name in (HISTORY_TABLE, *STANDARD_REPORTS)
        if name in tables.names
    ]
    return hashlib.sha256(repr(paths).encode()).hexdigest()


def _write_reports(update: Update) -> None:
    update.replace_all(standard_reports(update.read(HISTORY_TABLE)))
    update.notes["report_edition"] = _compute_report_version(update)


def _read_reports(tables: Store | Update) -> dict[str, DataFrame]:
    return {name: tables.read(name) for name in STANDARD_REPORTS}


def refresh_layoffs(spark: SparkSession, source: str, target: str) -> Store:
    """Load new files from ``layoffs_lines``, merge them into the history table and refresh its eight reports.

    All unprocessed files are cleaned as a single batch, and malformed lines go to ``delivery_quarantine``.
    ``report_movements`` records every metric before and after the latest batch.
    The load, merge and reports are committed atomically, so an interrupted job is safe to rerun.
    """
    lines_df = read_validated(spark, source, "layoffs_lines")
    corrections = read_corrections(spark, source)
    store = open_history(spark, source, target)
    if store.notes.get("report_edition") != _compute_report_version(store):
        with store.update() as update:
            _write_reports(update)
    if (batch := filter_new_lines(store, lines_df, _DELIVERY_LAYOUT)) is None:
        return store

    with store.update() as update:
        loaded_df, rejected_df = write_lines(update, batch, _DELIVERY_LAYOUT)
        write_merge(
            update, materialize(clean(loaded_df.select(*EVENT_COLUMNS), corrections))
        )
        _write_reports(update)
        update.replace(
            MOVEMENTS_TABLE,
            compare_report_metrics(_read_reports(store), _read_reports(update)),
        )
        lines_loaded = loaded_df.count()
        merge_stats = update.notes["last_merge"]
        update.notes["last_delivery"] = {
            "lines_loaded": lines_loaded,
            "lines_rejected": rejected_df.count(),
            "rows_cleaned_away": lines_loaded - merge_stats["added"],
            "rows_removed": merge_stats["removed"],
            "rows_added": merge_stats["added"],
        }
    return store
