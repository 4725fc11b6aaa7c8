"""Tests for the recurring jobs. All input lines are synthetic, including the malformed ones."""

from datetime import date
from decimal import Decimal

from tablewash import cli
from tablewash.jobs import history, refresh
from tablewash.jobs.ingest import LAYOFFS_CSV
from tablewash.sources.store import Store
from tablewash.streaming import deliveries
from tests.faults import stop_at_publication
from tests.rows import add_file, collect_multiset, make_layoff, make_sale, write_source


def _make_lines(
    file_name: str, first_id: int, *texts: str, first_no: int = 1
) -> list[dict]:
    return [
        {
            "line_id": first_id + offset,
            "file_name": file_name,
            "line_no": first_no + offset,
            "line_text": text,
        }
        for offset, text in enumerate(texts)
    ]


def _make_layoff_file_lines(file_name: str, first_id: int, *records: str) -> list[dict]:
    return _make_lines(file_name, first_id, ",".join(LAYOFFS_CSV.header), *records)


def _collect_report_changes(store: Store, report: str) -> set[tuple]:
    changes_df = store.read(refresh.MOVEMENTS_TABLE).filter(
        f"report = '{report}' AND measure = 'total_layoffs'"
    )
    return set(
        collect_multiset(changes_df.select("label", "amount_before", "amount_after"))
    )


def test_refresh_is_atomic_and_idempotent(spark, tmp_path, target):
    existing_rows = [
        make_layoff(0, event_date=date(2023, 3, 6)),
        make_layoff(
            0,
            company="Bolt",
            industry="Food",
            total_laid_off=5,
            event_date=date(2022, 1, 2),
        ),
    ]
    updated_record = "ACME,Oslo,travel,7,0.1,3/6/2023,Seed,Norway,50"
    lines = _make_layoff_file_lines(
        "monday",
        1,
        updated_record,
        updated_record,
        "Bolt,Oslo,NULL,9,0.1,1/2/2022,Seed,Norway,50",
        "cut,off",
    )
    source = write_source(
        tmp_path / "source", layoffs_history=existing_rows, layoffs_lines=lines
    )

    with stop_at_publication(3):
        refresh.refresh_layoffs(spark, source, target)
    interrupted_store = Store(spark, target)
    assert (
        interrupted_store.read("total_layoffs").collect() == [(105,)]
        and "delivery_raw" not in interrupted_store.names
    )
    assert set(
        collect_multiset(
            interrupted_store.read(history.HISTORY_TABLE).select("total_laid_off")
        )
    ) == {(100,), (5,)}

    store = refresh.refresh_layoffs(spark, source, target)
    assert _collect_report_changes(store, "layoff_share_by_industry") == {
        ("travel", 100, 7),
        ("Food", 5, None),
        (None, None, 9),
    }
    expected_counts = {
        "lines_loaded": 3,
        "lines_rejected": 1,
        "rows_cleaned_away": 1,
        "rows_removed": 2,
        "rows_added": 2,
    }
    assert store.notes["last_delivery"] == expected_counts
    quarantine_df = store.read("delivery_quarantine").select(
        "file_name", "line_text", "reason"
    )
    assert quarantine_df.collect() == [("monday", "cut,off", "bad_shape")]

    rerun_store = refresh.refresh_layoffs(spark, source, target)
    assert [rerun_store.paths(name) for name in rerun_store.names] == [
        store.paths(name) for name in store.names
    ]


def test_refresh_includes_rows_merged_by_other_jobs(spark, tmp_path, target):
    source = write_source(tmp_path / "source", layoffs_raw=[make_layoff(1)])
    refresh.refresh_layoffs(spark, source, target)
    history.merge_import(spark, source, target)
    add_file(
        source,
        "layoffs_lines",
        _make_layoff_file_lines(
            "tuesday", 1, "Bolt,Oslo,Food,9,0.1,1/2/2022,Seed,Norway,50"
        ),
    )
    assert _collect_report_changes(
        refresh.refresh_layoffs(spark, source, target), "total_layoffs"
    ) == {(None, 100, 109)}


def test_stream_upserts_latest_line_per_transaction_across_restarts(
    spark, tmp_path, target
):
    existing_rows = [
        make_sale(1, product_category="TOYS"),
        make_sale(2),
        make_sale(3, product_category="Tea"),
        make_sale(None),
    ]
    source = write_source(tmp_path / "source", retail_raw=existing_rows)

    def append_lines(first_id: int, *records: str) -> None:
        add_file(
            source,
            "retail_lines",
            _make_lines("till", first_id, *records, first_no=first_id),
        )

    def run_stream() -> set[tuple]:
        cli.main(["stream", "retail-deliveries", source, target])
        return set(collect_multiset(Store(spark, target).read(deliveries.REPORT_TABLE)))

    assert run_stream() == {("TOYS", 2, 0, 0, 40, 66.67), ("Tea", 1, 0, 0, 20, 33.33)}

    append_lines(
        20,
        "1,2023-01-05,C1,Male,30,toys,2,10,5",
        "3,2023-01-05,C1,Male,30,NULL,2,10,",
        "cut,off",
    )
    with stop_at_publication(1):
        run_stream()
    expected_report = {
        ("Toys", 2, 1, 1, Decimal(25), 100.0),
        (None, 1, 1, 0, None, None),
    }
    assert run_stream() == expected_report

    append_lines(
        10,
        "1,2023-01-05,C1,Male,30,Books,1,99,99",
        "NULL,2023-01-05,C1,Male,30,Books,1,99,99",
    )
    with stop_at_publication(1, published=True):
        run_stream()
    assert run_stream() == expected_report

    store = Store(spark, target)
    current_df = deliveries.TRANSACTIONS.read(store).select("transaction_id", "line_id")
    assert collect_multiset(current_df) == {(1, 20): 1, (2, None): 1, (3, 21): 1}
    quarantine_df = store.read(deliveries.QUARANTINE_TABLE).select("line_id", "reason")
    assert collect_multiset(quarantine_df) == {(22, "bad_shape"): 1, (11, "no_id"): 1}
