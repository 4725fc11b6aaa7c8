from datetime import datetime
from decimal import Decimal

import pytest

from tablewash.jobs import retail
from tablewash.plans.retail_reports import STANDARD_REPORTS
from tablewash.queries.retail_sql import UPSERT_RETAIL_TRANSACTIONS
from tablewash.sources.store import Store
from tablewash.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.faults import stop_at_publication
from tests.rows import make_sale, write_source


def test_retail_job_writes_reports_and_data_quality_checks(spark, tmp_path, target):
    overrides = {"quantity": 1, "price_per_unit": Decimal("1.00"), "gender": "Male"}
    rows = [
        make_sale(1, total_amount=Decimal("20.01")),
        make_sale(2, total_amount=Decimal("20.02"), date_text="2023-02-30"),
        make_sale(3, total_amount=None, gender="FEMALE", date_text=None),
        make_sale(4, **overrides, total_amount=Decimal("1.00")),
        make_sale(5, **overrides, total_amount=Decimal("1.01")),
    ]
    store = retail.report_retail(
        spark, write_source(tmp_path / "source", retail_raw=rows), target
    )

    assert len(STANDARD_REPORTS) == 13 and set(STANDARD_REPORTS) < set(store.names)
    assert store.read("retail_prepared").count() == 5
    for check_table in ("mismatched_totals", "retail_unreadable_dates"):
        assert [row.transaction_id for row in store.read(check_table).collect()] == [2]
    assert {row.column_value for row in store.read("distinct_values").collect()} == {
        "FEMALE",
        "Male",
        "Toys",
    }
    assert {row[:2] for row in store.read("gender_avg_share").collect()} == {
        ("FEMALE", 20.02),
        ("Male", 1.01),
    }


def test_invalid_age_groups_abort_in_strict_mode_and_are_counted_in_lenient_mode(
    spark, tmp_path, target
):
    source = write_source(
        tmp_path / "source",
        retail_raw=[make_sale(1), make_sale(2, age=17), make_sale(3, age=None)],
    )
    with pytest.raises(Exception, match="not a member of age_group"):
        retail.restrict_age_groups(spark, source, target, strict=True)
    assert Store(spark, target).names == []
    assert retail.restrict_age_groups(spark, source, target).notes == {
        "rows_outside_age_groups": 2
    }


def test_upsert_does_not_overwrite_newer_record_with_older_version(
    spark, tmp_path, target
):
    newer_source = write_source(
        tmp_path / "newer",
        retail_raw=[make_sale(1, gender=None, loaded_at=datetime(2024, 1, 1))],
    )
    older_source = write_source(
        tmp_path / "older",
        retail_raw=[
            make_sale(1),
            make_sale(2),
            make_sale(2, age=None),
            make_sale(2, age=29),
        ],
    )
    retail.upsert_transactions(spark, newer_source, target, "first")
    current_df = retail.CURRENT_TRANSACTIONS.read(
        retail.upsert_transactions(spark, older_source, target, "second")
    )
    assert set(current_df.select("transaction_id", "gender", "age").collect()) == {
        (1, None, 30),
        (2, "Female", 30),
    }


def test_upsert_handles_interrupted_replayed_and_out_of_order_loads(
    spark, odd_source, target
):
    raw_df = read_table(spark, odd_source, "retail_raw")

    def run_load(load_id):
        retail.upsert_load(
            Store(spark, target),
            raw_df.filter(f"pmod(hash(age, gender), 3) = {load_id}"),
            f"load {load_id}",
        )

    run_load(2)
    with stop_at_publication(1):
        run_load(0)
    with stop_at_publication(1, published=True):
        run_load(1)
    for load_id in (0, 1, 2):
        run_load(load_id)

    store = Store(spark, target)
    assert_matches_sql(
        retail.CURRENT_TRANSACTIONS.read(store), UPSERT_RETAIL_TRANSACTIONS, odd_source
    )
    assert (
        store.read("without_id").count()
        == raw_df.filter("transaction_id IS NULL").count()
        > 0
    )
