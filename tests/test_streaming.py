import random
from collections.abc import Callable
from typing import NamedTuple

import pytest

from tablewash.jobs.layoffs import read_corrections
from tablewash.queries import streams_sql
from tablewash.sources.store import Store, Update
from tablewash.streaming import layoffs, retail
from tablewash.streaming.runner import replay_table, run_stream, read_table_stream
from tests.comparison import assert_matches_sql
from tests.faults import stop_at_publication
from tests.rows import (
    add_file,
    collect_multiset,
    make_layoff,
    generate_edge_case_tables,
    write_source,
)


class StreamingJobCase(NamedTuple):
    run: Callable
    table: str
    read: Callable
    sql: str
    set_aside: dict[str, str] = {}


JOBS = [
    StreamingJobCase(
        layoffs.standardize_stream,
        "layoffs_raw",
        lambda store: store.read("layoffs_standardized"),
        streams_sql.STREAM_STANDARDIZE_LAYOFFS,
        {
            "without_measure": "FROM layoffs_raw WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL"
        },
    ),
    StreamingJobCase(
        layoffs.deduplicate_stream,
        "layoffs_raw",
        layoffs.unique_events,
        streams_sql.STREAM_DEDUP_LAYOFFS,
    ),
    StreamingJobCase(
        layoffs.backfill_industry_stream,
        "layoffs_raw",
        layoffs.industry_fills,
        streams_sql.STREAM_INDUSTRY_BACKFILL,
    ),
    StreamingJobCase(
        layoffs.monthly_share_stream,
        "layoffs_raw",
        lambda store: store.read("layoff_share_by_month"),
        streams_sql.STREAM_LAYOFF_SHARE_BY_MONTH,
    ),
    StreamingJobCase(
        retail.check_totals_stream,
        "retail_raw",
        lambda store: store.read("daily_tally"),
        streams_sql.STREAM_CHECK_PRODUCT,
        {
            "mismatched_totals": "FROM retail_raw WHERE abs(total_amount - quantity * price_per_unit) > 0.01"
        },
    ),
    StreamingJobCase(
        retail.repeat_buyers_stream,
        "retail_raw",
        retail.current_repeat_buyers,
        streams_sql.STREAM_REPEAT_BUYERS,
    ),
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.run.__name__)
def test_stream_processes_batches_exactly_once_across_restarts(
    spark, tmp_path, target, job
):
    tables = generate_edge_case_tables()
    rows = tables.pop(job.table)
    random.Random(1).shuffle(rows)
    source = write_source(tmp_path / "source", **tables, **{job.table: rows[0::3]})
    extra_args = (
        [read_corrections(spark, source)]
        if job.run is layoffs.standardize_stream
        else []
    )

    def run_job() -> Store:
        return job.run(
            read_table_stream(spark, source, job.table, files_per_batch=1),
            target,
            *extra_args,
        )

    assert_matches_sql(job.read(run_job()), job.sql, source)

    # Interrupt the second batch twice: before publishing, then after publishing but before Spark checkpoints it.
    add_file(source, job.table, rows[1::3])
    for published in (False, True):
        with stop_at_publication(1, published):
            run_job()
    assert_matches_sql(job.read(Store(spark, target)), job.sql, source)

    add_file(source, job.table, rows[2::3])
    store = run_job()
    assert store.notes["last_batch"] == 2
    assert_matches_sql(job.read(store), job.sql, source)
    for table, sql in job.set_aside.items():
        assert assert_matches_sql(store.read(table), sql, source)


def test_backfill_updates_only_when_new_donor_value_sorts_first(
    spark, tmp_path, target
):
    fills, written_paths = [], set()
    for src_id, industry in enumerate([None, "Retail", "Travel", "Energy"]):
        add_file(tmp_path, "layoffs_raw", [make_layoff(src_id, industry=industry)])
        store = layoffs.backfill_industry_stream(
            read_table_stream(spark, str(tmp_path), "layoffs_raw", 1), target
        )
        fills += layoffs.industry_fills(store).collect()
        written_paths.update(store.paths(layoffs.FILLS_TABLE))
    assert fills == [
        (0, "Acme", "Oslo", industry)
        for industry in (None, "Retail", "Retail", "Energy")
    ]
    assert len(written_paths) == 3


def test_small_backfill_batch_avoids_full_state_scan(
    spark, tmp_path, target, monkeypatch
):
    def run_batch(rows: list[dict]) -> Store:
        add_file(tmp_path, "layoffs_raw", rows)
        return layoffs.backfill_industry_stream(
            read_table_stream(spark, str(tmp_path), "layoffs_raw", 1), target
        )

    def read_and_count(update: Update, *args):
        df = original_read(update, *args)
        row_counts.append(df.count())
        return df

    run_batch([make_layoff(n, company=f"c{n}", industry=None) for n in range(3000)])
    original_read, row_counts = Update.read, []
    monkeypatch.setattr(Update, "read", read_and_count)
    new_company_rows = [
        make_layoff(3001 + n, company=f"new{n}", industry="Film" if n % 2 else None)
        for n in range(9)
    ]
    store = run_batch([make_layoff(3000, company="c7"), *new_company_rows])
    assert 0 < sum(row_counts) < 150
    assert collect_multiset(
        layoffs.industry_fills(store).select("filled_industry")
    ) == {("Travel",): 1, (None,): 3004}


def test_stream_rejects_existing_target_with_missing_checkpoint(
    spark, odd_source, target
):
    with Store(spark, target).update() as update:
        update.notes["last_batch"] = 4
    with pytest.raises(RuntimeError, match="no checkpoint"):
        retail.check_totals_stream(
            read_table_stream(spark, odd_source, "retail_raw", 1), target
        )


def test_replay_table_splits_single_file_into_micro_batches(
    spark, small_source, target
):
    batch_sizes = []
    run_stream(
        replay_table(spark, small_source, "retail_raw", 3),
        target,
        lambda _, batch_df: batch_sizes.append(batch_df.count()),
    )
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes)
        == spark.read.parquet(f"{small_source}/retail_raw.parquet").count()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
