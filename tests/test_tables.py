from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stridelake.folders import Folder
from stridelake.schemas import ACTIVITIES, OPERATIONAL_TABLES
from stridelake.scratch import (
    materialize_result,
    materialize,
    scratch_path,
    scratch_scope,
)
from stridelake.sinks.objects import ObjectStore
from stridelake.sinks.ranged import TableLayout
from stridelake.sinks.store import (
    ConstraintError,
    append_rows,
    ensure_tables,
    publish_tables,
)
from stridelake.sinks.tables import ConcurrentWriteError
from tests.support import at, list_files, make_df, make_labels_df, rows, values

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}


def make_key_value_df(spark, mapping):
    return make_df(
        spark,
        KEY_VALUE_SCHEMA,
        ({"key": key, "value": value} for key, value in mapping.items()),
    )


def test_named_load_is_idempotent_even_after_replace(spark, store):
    table = store.table("numbers")
    table.append(spark.range(2), "first")
    assert values(table.append(spark.range(5), "first"), "id") == [0, 1]
    table.replace(table.read().filter("id > 0"))
    table.append(spark.range(2), "first")
    table.append(spark.range(7, 8))
    assert values(table.read(), "id") == [1, 7]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    table = store.table("numbers")
    table.replace(spark.range(3))
    files_before = list_files(store.root)
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("boom"))
        .alias("id")
    )
    with pytest.raises(Exception, match="boom"):
        getattr(table, write)(failing_df)
    assert list_files(store.root) == files_before
    assert values(table.read(), "id") == [0, 1, 2]


def test_replace_overwrites_schema_and_preserves_earlier_snapshot(spark, store):
    table = store.table("numbers")
    snapshot_df = table.replace(spark.range(2))
    table.replace(make_key_value_df(spark, {1: 2}))
    assert table.read().columns == list(KEY_VALUE_SCHEMA)
    assert values(snapshot_df, "id") == [0, 1]
    assert len(table.superseded()) == 1


def test_append_rejects_path_traversal_in_load_name(spark, store):
    with pytest.raises(ValueError, match="load"):
        store.table("numbers").append(spark.range(1), "../elsewhere")


def test_ensure_tables_is_idempotent_and_writes_parquet_schemas(spark, store):
    store.table("sports").append(make_labels_df(spark, {1: "Padel"}))
    ensure_tables(store)
    files_before = list_files(store.root)
    ensure_tables(store)
    assert list_files(store.root) == files_before
    assert rows(store.read("sports")) == [(1, "Padel")]
    for name, schema in OPERATIONAL_TABLES.items():
        assert spark.read.parquet(str(store.table(name).location())).drop(
            "load"
        ).dtypes == list(schema.items())


def test_constraint_violation_rejects_entire_batch(spark, store):
    store.table("sports").append(make_labels_df(spark, {1: "Padel"}))
    dates = {"start_date": at("2025-01-01"), "end_date": at("2025-01-01")}
    valid_row = {"id": 1, "id_sport": 1, **dates}
    invalid_row = {"id": 2, "id_sport": 2, **dates}
    with pytest.raises(ConstraintError):
        append_rows(
            store, "activities", make_df(spark, ACTIVITIES, [valid_row, invalid_row])
        )
    assert store.read("activities").isEmpty()
    assert rows(store.read("constraint_violations")) == [
        ("unknown_parent", "id_sport", 2, 1, "activities")
    ]
    assert values(
        append_rows(store, "activities", make_df(spark, ACTIVITIES, [valid_row])), "id"
    ) == [1]


@pytest.mark.parametrize("database", [None, "published"])
def test_published_table_reflects_append_and_replace(spark, store, database):
    store.table("numbers").append(spark.range(1))
    publish_tables(store, ["numbers"], database)
    (name,) = publish_tables(store, ["numbers"], database)
    assert values(spark.table(name), "id") == [0]
    store.table("numbers").append(spark.range(5, 6))
    assert values(spark.table(name), "id") == [0, 5]
    store.table("numbers").replace(make_key_value_df(spark, {1: 2}))
    assert rows(spark.table(name)) == [(1, 2)]


def test_replace_succeeds_after_catalog_entry_is_dropped(spark, store):
    store.table("numbers").append(spark.range(1))
    publish_tables(store, ["numbers"], "passing")
    spark.sql("DROP DATABASE passing CASCADE")
    assert values(store.table("numbers").replace(spark.range(2)), "id") == [0, 1]


@pytest.mark.parametrize("by_another_job", [True, False])
def test_replace_fails_on_concurrent_append(spark, store, by_another_job):
    table = store.table("numbers")
    table.append(spark.range(3))
    filtered_df = table.read().filter("id > 0")
    (store.table("numbers") if by_another_job else table).append(
        spark.range(7, 8), "meanwhile"
    )
    with pytest.raises(ConcurrentWriteError):
        table.replace(filtered_df)
    assert values(table.replace(table.read().filter("id > 0")), "id") == [1, 2, 7]


def test_compaction_preserves_rows_and_skips_compacted_files(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(1))
    (name,) = publish_tables(store, ["numbers"])
    for start in (1, 4):
        base_files = set(table.read().inputFiles()) - {
            path for path in table.read().inputFiles() if "load=n" in path
        }
        for number in range(start, start + 3):
            table.append(spark.range(number, number + 1), f"n{number}")
        table.fold([load for load in table.loads() if load != f"n{number}"])
        assert base_files < set(spark.table(name).inputFiles())
    table.append(spark.range(1, 2), "n1")
    assert (
        values(table.read(), "id") == values(spark.table(name), "id") == list(range(7))
    )
    assert spark.table(name).columns == table.read().columns == ["id"]
    assert not any(
        folder in path
        for folder in table.superseded()
        for path in table.read().inputFiles()
    )


def test_upsert_keeps_latest_row_per_key_across_compaction_for_all_readers(
    spark, store
):
    table = store.ranged(
        "pairs", TableLayout(KEY_VALUE_SCHEMA, "key div 10", ["key"], max_loads=2)
    )
    table.publish("pairs")
    expected = {}
    for step in range(6):
        updates = {None: -step, step % 2: -step, 10 + step: None}
        table.append(make_key_value_df(spark, updates), f"step-{step}")
        expected |= updates
    table.append(make_key_value_df(spark, {None: 99}), "step-0")
    for actual_df in (table.read(), store.read("pairs"), spark.table("pairs")):
        assert dict(rows(actual_df)) == expected and actual_df.count() == len(expected)
    assert rows(table.lookup(make_key_value_df(spark, {None: 0, 1: 0, 77: 0}))) == [
        (None, -5),
        (1, -5),
    ]


def test_small_batch_io_stays_bounded_as_table_grows(spark, store):
    table = store.ranged(
        "pairs", TableLayout(KEY_VALUE_SCHEMA, "key div 100", ["key"], max_loads=3)
    )
    batch_df = make_key_value_df(spark, {5: 1})
    for step in range(5):
        table.append(
            spark.range(step * 1000, step * 1000 + 1000).selectExpr(
                "id AS key", "0L AS value"
            )
        )
        other_partition_files = {
            path for path in table.read().inputFiles() if "/part=0/" not in path
        }
        table.append(batch_df)
        scanned_files = table.lookup(batch_df).inputFiles()
        assert (
            len(scanned_files) <= 3
            and spark.read.parquet(*scanned_files).count() <= 102
        )
        assert other_partition_files < set(table.read().inputFiles())
    assert table.read().count() == 5000


def test_write_interrupted_between_partitions_recovers_committed_data(
    spark, store, monkeypatch
):
    table = store.ranged("pairs", TableLayout(KEY_VALUE_SCHEMA, "key", ["key"]))
    original_move_to = Folder.move_to

    def fail_on_second_partition(folder, target):
        if "/part=2/" in str(target):
            raise OSError("stopped on purpose")
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(Folder, "move_to", fail_on_second_partition)
        table.append(make_key_value_df(spark, {1: 10, 2: 20}), "batch")
    table.append(make_key_value_df(spark, {1: 11, 2: 21}), "batch")
    assert rows(table.read()) == [(1, 10), (2, 20)]


def test_replace_ranges_overwrites_only_affected_partitions_for_all_readers(
    spark, store
):
    table = store.ranged("pairs", TableLayout(KEY_VALUE_SCHEMA, "key", column="key"))
    table.replace_ranges(make_key_value_df(spark, {1: 10, 2: 20, 4: 40}))
    (name,) = publish_tables(store, ["pairs"], "ranged")
    unchanged_files = {path for path in table.read().inputFiles() if "/key=1/" in path}
    table.replace_ranges(make_key_value_df(spark, {2: 21, 3: 30}), emptied=["4"])
    assert (
        rows(table.read())
        == rows(store.read("pairs"))
        == rows(spark.table(name))
        == [(1, 10), (2, 21), (3, 30)]
    )
    assert unchanged_files < set(table.read().inputFiles())


@pytest.mark.parametrize("file_format", ["orc", "parquet"])
def test_object_table_commits_without_renaming_a_folder(
    spark, tmp_path, monkeypatch, file_format
):
    monkeypatch.delattr(Folder, "move_to")
    table = ObjectStore(spark, str(tmp_path), file_format).table("numbers")
    table.append(spark.range(2), "batch")
    table.publish("on_objects")
    table.append(spark.range(5), "batch")
    table.append(spark.range(7, 8))
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="boom"):
            write(
                spark.range(100).selectExpr(
                    "if(id < 99, id, raise_error('boom')) AS id"
                )
            )
    assert (
        values(table.read(), "id")
        == values(spark.table("on_objects"), "id")
        == [0, 1, 7]
    )
    table.replace(make_key_value_df(spark, {1: 2}))
    assert rows(spark.table("on_objects")) == [(1, 2)] and len(table.superseded()) == 2
    assert all(
        path.endswith(file_format) for path in spark.table("on_objects").inputFiles()
    )


def test_materialize_result_deletes_intermediate_files(spark):
    intermediate_dfs = []

    @materialize_result
    def double_ids(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert values(double_ids(spark.range(3)), "id") == [0, 2, 4]
    assert not Path(
        intermediate_dfs[0].inputFiles()[0].removeprefix("file://")
    ).exists()


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    outer_path = scratch_path(spark, "lasting")
    with scratch_scope():
        scoped_file = Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_file.exists() and Path(outer_path).exists()
