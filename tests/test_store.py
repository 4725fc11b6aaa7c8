from pathlib import Path
from types import SimpleNamespace

import pytest

from tablewash.operators.grouping import aggregate
from tablewash.operators.schema import SchemaError
from tablewash.sources import scratch
from tablewash.sources.catalog import create_and_insert
from tablewash.sources.files import Folder
from tablewash.sources.store import MergedTable, Store
from tests.rows import collect_multiset


def test_update_commits_tables_and_notes_atomically_on_exit(spark, target):
    with Store(spark, target).update() as update:
        update.replace_all({"a": spark.range(2), "b": spark.range(3)})
        update.notes["run"] = "först"
        assert Store(spark, target).names == []
    reopened = Store(spark, target)
    assert (reopened.read("a").count(), reopened.read("b").count(), reopened.notes) == (
        2,
        3,
        {"run": "först"},
    )


def test_failed_update_preserves_existing_tables(spark, target):
    store = Store(spark, target)
    with store.update() as update:
        update.replace("a", spark.range(2))
    with pytest.raises(Exception, match="midway"), store.update() as update:
        update.replace("a", spark.range(9))
        update.replace(
            "b",
            spark.range(9).selectExpr("if(id = 8, raise_error('midway'), id) AS id"),
        )
    for snapshot in (store, Store(spark, target)):
        assert (snapshot.names, snapshot.read("a").count()) == (["a"], 2)


def test_overwriting_table_from_itself_retains_superseded_files(spark, target):
    store = Store(spark, target)
    with store.update() as update:
        previous_df = update.replace("a", spark.range(4))
    previous_paths = store.paths("a")
    with store.update() as update:
        update.replace("a", store.read("a").filter("id < 3"))
        update.append("a", spark.range(10, 12))
    assert (store.read("a").count(), previous_df.count(), store.superseded()) == (
        5,
        4,
        previous_paths,
    )


def test_append_rejects_schema_mismatch(spark, target):
    with pytest.raises(ValueError, match="holds"), Store(
        spark, target
    ).update() as update:
        update.append("a", spark.range(1))
        update.append("a", spark.sql("SELECT 'x' AS id"))


def test_second_writer_fails_on_commit_conflict(spark, target):
    first_writer = Store(spark, target)
    second_writer = Store(spark, target)
    with first_writer.update() as update:
        update.notes["by"] = "first"
    with pytest.raises(FileExistsError), second_writer.update() as update:
        update.notes["by"] = "second"
    assert Store(spark, target).notes == {"by": "first"}


def test_store_finds_latest_manifest_with_few_probes_and_no_listing(
    spark, target, monkeypatch
):
    store = Store(spark, target)
    for version in range(1, 71):
        with store.update() as update:
            update.notes["number"] = version
        assert Store(spark, target).notes["number"] == version
    original_exists, probes = Folder.exists, []
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder, name: probes.append(name) or original_exists(folder, name),
    )
    monkeypatch.delattr(Folder, "names_in")
    assert Store(spark, target).notes["number"] == 70 and len(probes) <= 16


def test_small_loads_merge_without_rewriting_large_table(spark, target):
    counts_table = MergedTable(
        "counts", lambda df: aggregate(df, ["id"], "sum(n) AS n"), max_parts=3
    )
    store = Store(spark, target)
    paths_per_load = []
    for num_rows in [100_000, 3, 3, 3, 3, 3]:
        with store.update() as update:
            update.merge(
                counts_table, spark.range(num_rows).selectExpr("id", "1L AS n")
            )
        paths_per_load.append(store.paths("counts"))
    assert all(
        len(paths) <= 3 and paths[0] == paths_per_load[0][0] for paths in paths_per_load
    )
    assert collect_multiset(counts_table.read(store).groupBy("n").count()) == {
        (6, 3): 1,
        (1, 99_997): 1,
    }


def test_compaction_limits_directory_count_of_appended_table(spark, target):
    store = Store(spark, target)
    for _ in range(7):
        with store.update() as update:
            update.append("log", spark.range(2))
            update.compact(max_parts=2)
        assert len(store.paths("log")) <= 2
    assert collect_multiset(store.read("log")) == {(0,): 7, (1,): 7}


def test_create_and_insert_maps_columns_by_position_and_leaves_no_catalog_entry(
    spark, target
):
    with Store(spark, target).update() as update:
        inserted_df = create_and_insert(
            update,
            "t",
            {"id": "bigint", "label": "string"},
            spark.sql("SELECT 1 AS label, 'x' AS id"),
        )
        with pytest.raises(SchemaError):
            create_and_insert(update, "u", {"label": "string"}, spark.range(1))
    assert inserted_df.first().asDict() == {"id": 1, "label": "x"}
    assert Store(spark, target).names == ["t"] and all(
        table.isTemporary for table in spark.catalog.listTables()
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    path = Path(scratch.new_scratch_path(spark).removeprefix("file:"))
    assert path.parent.is_dir() and not path.exists()
    assert checkpoint_dir is None or path.is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session)
