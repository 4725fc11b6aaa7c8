from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tablewash.jobs import history, layoffs, retail, staging
from tablewash.operators.schema import SchemaError
from tablewash.plans.layoff_reports import STANDARD_REPORTS
from tablewash.sources.store import Store
from tablewash.sources.tables import TYPED_LAYOFF_FIELDS, read_with_inferred_schema
from tests.faults import stop_at_publication
from tests.rows import add_file, collect_multiset, make_layoff, make_sale, write_source

MARCH_6 = date(2023, 3, 6)

# Synthetic events, one per cleaning rule. The mojibake in the location is intentional.
RAW_ROWS = [
    make_layoff(1),
    make_layoff(2),
    make_layoff(3, date_text="11/16/2022"),
    make_layoff(4, company="ÁCME"),
    make_layoff(5, company=" Acme"),
    make_layoff(6, industry="", total_laid_off=20, country="Norway.."),
    make_layoff(7, industry="Retail", total_laid_off=None, percentage_laid_off=None),
    make_layoff(
        8,
        company="Coin",
        industry="CryptoCurrency",
        date_text="2/30/2023",
        country="Italy. ",
    ),
    make_layoff(9, company="Coin", industry=" Crypto", date_text=None),
    make_layoff(10, company="O'Brien", location="KÃ¶ln", industry=None),
    make_layoff(11, company="Void", industry=" ", stage="Seed "),
]
EXPECTED_CLEAN_ROWS = Counter(
    [
        (1, "Acme", "Oslo", "Travel", 100, "0.1", MARCH_6, "Seed", "Norway", 50),
        (5, "Acme", "Oslo", "Travel", 100, "0.1", MARCH_6, "Seed", "Norway", 50),
        (6, "Acme", "Oslo", "Retail", 20, "0.1", MARCH_6, "Seed", "Norway", 50),
        (8, "Coin", "Oslo", "Crypto Currency", 100, "0.1", None, "Seed", "Italy.", 50),
        (9, "Coin", "Oslo", "Crypto", 100, "0.1", None, "Seed", "Norway", 50),
        (10, "O'Brien", "Köln", "Gaming", 100, "0.1", MARCH_6, "Seed", "Norway", 50),
        (11, "Void", "Oslo", "", 100, "0.1", MARCH_6, "Seed", "Norway", 50),
    ]
)


@pytest.fixture
def source(tmp_path) -> str:
    return write_source(
        tmp_path / "source",
        layoffs_raw=RAW_ROWS,
        layoffs_history=[
            make_layoff(0, company=name, event_date=MARCH_6)
            for name in ("ACME", "acme", "O'Brien")
        ],
        industry_overrides=[
            {"override_id": 1, "company": "o'brien", "industry": "Gaming"}
        ],
        location_fixes=[{"fix_id": 1, "old_value": "KÃ¶ln", "new_value": "Köln"}],
    )


def read_folder_contents(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_cleaning_applies_rules_in_order_and_writes_quality_reports(
    spark, source, target
):
    source_snapshot = read_folder_contents(source)
    store = layoffs.clean_layoffs(spark, source, target)
    assert collect_multiset(store.read("layoffs_clean")) == EXPECTED_CLEAN_ROWS
    assert store.read("layoffs_staging").count() == len(RAW_ROWS)
    assert dict(store.read("row_counts").collect()) == {"staged": 11, "deduplicated": 8}
    assert [row.src_id for row in store.read("layoffs_unreadable_dates").collect()] == [
        8
    ]
    profile = {
        row.column_name: row.missing_percentage
        for row in store.read("missing_profile").collect()
    }
    assert (profile["total_laid_off"], profile["event_date"]) == (12.5, 25.0)
    assert read_folder_contents(source) == source_snapshot


def test_rerun_overwrites_table_and_reports(spark, source, target):
    layoffs.clean_and_report(spark, source, target)
    store = layoffs.clean_and_report(spark, source, target, date_in_key=True)
    assert set(STANDARD_REPORTS) < set(store.names)
    assert store.read("layoffs_clean").count() == EXPECTED_CLEAN_ROWS.total() + 1
    assert dict(store.read("layoffs_per_year").collect()) == {2022: 100, 2023: 420}


def test_source_schema_mismatch_fails_before_any_write(spark, source, target, tmp_path):
    invalid_df = spark.read.parquet(f"{source}/layoffs_raw.parquet").withColumnRenamed(
        "stage", "phase"
    )
    invalid_df.withColumn("src_id", invalid_df.src_id.cast("string")).write.parquet(
        f"{tmp_path}/other/layoffs_raw.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="src_id should be bigint but is string; stage should be string but is missing",
    ):
        layoffs.clean_layoffs(spark, f"{tmp_path}/other", target)
    assert not Path(target).exists()


def test_staged_cleaning_resumes_without_rerunning_completed_stages(
    spark, source, target
):
    completed_paths = {}
    for stage_index in range(len(layoffs.STAGE_TABLES)):
        with stop_at_publication(2 if stage_index else 1):
            layoffs.clean_in_stages(spark, source, target)
        store = Store(spark, target)
        assert store.names == list(layoffs.STAGE_TABLES.values())[:stage_index]
        assert all(
            completed_paths.setdefault(name, store.paths(name)) == store.paths(name)
            for name in store.names
        )

    store = layoffs.clean_in_stages(spark, source, target)
    assert collect_multiset(store.read("layoffs_clean")) == EXPECTED_CLEAN_ROWS
    assert [row.rows_removed for row in layoffs.describe_stages(store).collect()] == [
        0,
        3,
        0,
        0,
        1,
    ]


def test_staged_cleaning_restarts_when_input_changes(spark, source, target):
    layoffs.clean_in_stages(spark, source, target, stop_after="deduplicated")
    add_file(source, "layoffs_raw", [make_layoff(12, company="Newcomer")])
    store = layoffs.clean_in_stages(spark, source, target, stop_after="staged")
    assert store.notes["stages"] == {"staged": 12}


def test_merge_is_atomic_and_idempotent(spark, source, target):
    with stop_at_publication(2):
        history.merge_import(spark, source, target)
    assert Store(spark, target).read("layoffs_history").count() == 3

    store, incoming_df = history.open_history_with_import(spark, source, target)
    merged_df = history.merge_into(store, incoming_df)
    assert store.notes["last_merge"] == {"kept": 1, "removed": 2, "added": 7}
    assert dict(merged_df.groupBy("origin").count().collect()) == {
        "kept": 1,
        "revised": 3,
        "new": 4,
    }
    rerun_store = history.merge_import(spark, source, target)
    assert (
        collect_multiset(rerun_store.read("layoffs_history"))
        == collect_multiset(store.read("layoffs_history"))
        == collect_multiset(merged_df.drop("origin"))
    )


def test_single_month_import_does_not_read_or_modify_other_partitions(
    spark, tmp_path, target
):
    dates = [None, MARCH_6, date(2023, 3, 7), date(2023, 4, 6), date(2022, 3, 6)]
    events = [make_layoff(0, event_date=event_date) for event_date in dates]
    source = write_source(
        tmp_path / "source",
        layoffs_history=events,
        layoffs_raw=[make_layoff(1, total_laid_off=7)],
    )
    paths = history.open_history(spark, source, target).paths("layoffs_history")
    other_partitions = [path for path in paths if not path.endswith("2023-03")]
    files = {
        file: data
        for path in other_partitions
        for file, data in read_folder_contents(path.removeprefix("file:")).items()
    }

    # Temporarily corrupt the other month partitions so the merge fails if it reads any of them.
    for file in files:
        file.write_bytes(b"spoiled")
    store = history.merge_import(spark, source, target)
    assert {file.read_bytes() for file in files} == {b"spoiled"}
    for file, data in files.items():
        file.write_bytes(data)

    assert (
        store.paths("layoffs_history")[:-1] == other_partitions
        and len(other_partitions) == 3
    )
    assert store.notes["last_merge"] == {"kept": 4, "removed": 1, "added": 1}
    history_df = read_with_inferred_schema(spark, target, "layoffs_history")
    assert history_df.columns == list(TYPED_LAYOFF_FIELDS)
    assert dict(
        history_df.select("event_date", "total_laid_off").collect()
    ) == dict.fromkeys(dates, 100) | {MARCH_6: 7}


@pytest.mark.parametrize(
    "job",
    [
        layoffs.clean_layoffs,
        layoffs.clean_and_report,
        retail.prepare_retail,
        retail.report_retail,
    ],
)
def test_strict_job_publishes_nothing_on_invalid_date(spark, source, target, job):
    add_file(
        source,
        "retail_raw",
        [make_sale(1), make_sale(2, date_text=None), make_sale(3, date_text="2023-05")],
    )
    with pytest.raises(SchemaError, match="date_text cannot be read in 1 rows"):
        job(spark, source, target, strict_dates=True)
    assert Store(spark, target).names == []


def test_corrections_report_changed_row_count(spark, source, target):
    changed = [
        history.apply_corrections(spark, source, target).notes["last_correction"][
            "changed"
        ]
        for _ in range(2)
    ]
    assert changed == [1, 0]
    assert collect_multiset(
        Store(spark, target).read("layoffs_history").select("industry")
    ) == {("Travel",): 2, ("Gaming",): 1}


def test_staging_table_is_not_published_on_row_count_mismatch(
    spark, source, target, monkeypatch
):
    number_duplicates = staging.number_duplicates
    monkeypatch.setattr(
        staging,
        "number_duplicates",
        lambda *args: number_duplicates(*args).filter("copy_no = 1"),
    )
    with pytest.raises(
        staging.CopyVerificationError, match="has 8 rows but its source has 11"
    ):
        staging.stage_numbered(spark, source, target)
    assert Store(spark, target).names == []
