from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import day, create_df
from tests.support import reset_catalog, collect_sorted_rows
from tierflow.errors import IncompleteWrite
from tierflow.storage.catalog import (
    create_database,
    create_table,
    recover_table,
    register,
    replace_table,
)
from tierflow.storage.daily import DailyTable
from tierflow.storage.evolving import EvolvingTable
from tierflow.storage.export import export_snapshot
from tierflow.storage.filesystem import Location
from tierflow.storage.scratch import materialise, stored_briefly
from tierflow.storage.tables import AppendTable, SnapshotTable, Table, batch_label
from tierflow.streaming.runner import append_stream

DATED_SCHEMA = "k int, event_day date"


def numbers(spark, *values):
    return create_df(spark, "k int", *zip(values))


def inject_failure(df):
    return df.selectExpr("if(k > 0, raise_error('made-up failure'), k) AS k")


def test_discard_only_removes_paths_created_by_current_run(spark, tmp_path):
    existing_dir = Location(spark, str(tmp_path))
    owned_file = existing_dir.new_child("own")
    owned_file.write_text("é")
    assert owned_file.read_text() == "é"
    owned_file.discard()
    with pytest.raises(PermissionError):
        existing_dir.discard()
    assert existing_dir.exists() and not owned_file.exists()


def test_materialise_writes_to_checkpoint_dir(spark):
    files = materialise(numbers(spark, 1)).inputFiles()
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert files and all(checkpoint_dir in file for file in files)


def test_temporary_files_are_deleted_on_context_exit(spark):
    with stored_briefly(numbers(spark, 1)) as df:
        files = [Location(spark, file) for file in df.inputFiles()]
        assert collect_sorted_rows(df) == [(1,)]
    assert files and not any(file.exists() for file in files)


def test_append_is_idempotent_and_failed_writes_are_not_visible(spark, lake):
    table = lake.table(AppendTable, "area", "t")
    table.create(numbers(spark).schema)
    assert collect_sorted_rows(table.read()) == []
    table.append("a", numbers(spark, 1))
    with pytest.raises(Exception, match="made-up failure"):
        table.append("b", inject_failure(numbers(spark, 0, 2)))
    table.create(numbers(spark).schema)
    table.append("a", numbers(spark, 1))
    assert collect_sorted_rows(table.read()) == [(1,)]
    table.append("b", numbers(spark, 2))
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


def test_append_resumes_interrupted_move(spark, lake, monkeypatch):
    table = lake.table(AppendTable, "area", "t")
    df = spark.range(3, numPartitions=3)
    table.create(df.schema)

    def move_one_file_then_fail(source, target):
        target.make_folder()
        (source / source.children()[0]).move_to(target / source.children()[0])
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("tierflow.storage.tables._finish_move", move_one_file_then_fail)
        table.append("a", df)
    table.append("a", df)
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_file_sink_table_ignores_uncommitted_files(spark, lake, tmp_path):
    source = str(tmp_path / "source")
    df = numbers(spark, 1)
    df.write.parquet(source)
    table = lake.table(Table, "area", "t")
    append_stream(spark.readStream.schema(df.schema).parquet(source), table)
    df.write.mode("append").parquet(table.data.uri)
    assert collect_sorted_rows(table.read()) == [(1,)]


def test_snapshot_recovers_from_replays_failures_and_catalog_loss(spark, lake):
    table = lake.table(SnapshotTable, "area", "t")
    table.create(numbers(spark).schema)
    for batch_id in (0, 1, 1, 2):
        table.replace(
            batch_label(batch_id), table.current().union(numbers(spark, batch_id))
        )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(batch_label(3), inject_failure(table.current()))
    reset_catalog(lake)
    reopened = lake.table(SnapshotTable, "area", "t")
    reopened.recover()
    assert collect_sorted_rows(reopened.read()) == [(0,), (1,), (2,)]


def test_snapshot_retains_only_last_two_versions_across_runs(spark, lake):
    for batch_id in range(4):
        table = lake.table(SnapshotTable, "area", "t")
        table.create(numbers(spark).schema)
        previous_df = table.current()
        table.replace(batch_label(batch_id), numbers(spark, batch_id))
    assert (collect_sorted_rows(previous_df), collect_sorted_rows(table.read())) == (
        [(2,)],
        [(3,)],
    )
    assert len(table.data.children()) == 2


def test_schema_evolution_adds_and_widens_columns_without_rewriting_files(spark, lake):
    table = lake.table(EvolvingTable, "area", "t")
    table.append("a", spark.sql("SELECT 7 AS v, struct(1 AS `x y`) AS s"))
    original_files = set(table.read().inputFiles())
    table.append(
        "b",
        spark.sql("SELECT 1.5D AS v, struct('p' AS z, 2L AS `x y`) AS s, true AS b"),
    )
    table.append("c", spark.sql("SELECT 'T9' AS v"))
    reset_catalog(lake)
    table.recover()
    assert table.read().columns == ["v", "s", "b"]
    assert collect_sorted_rows(table.read()) == [
        ("1.5", {"x y": 2, "z": "p"}, True),
        ("7", {"x y": 1, "z": None}, None),
        ("T9", None, None),
    ]
    assert original_files < set(table.read().inputFiles())


def test_append_missing_is_idempotent_and_preserves_other_partitions(spark, lake):
    table = lake.table(DailyTable, "area", "t")
    table.create(create_df(spark, DATED_SCHEMA).schema)
    table.append_missing(create_df(spark, DATED_SCHEMA, (1, day(0)), (None, None)))
    original_files = table.read().inputFiles()
    for _ in range(2):
        table.append_missing(
            create_df(spark, DATED_SCHEMA, (1, day(0)), (None, None), (1, day(1)))
        )
    assert collect_sorted_rows(table.read()) == [(1, day(0)), (1, day(1)), (None, None)]
    assert len(set(table.read().inputFiles()) ^ set(original_files)) == 1


def test_replace_days_can_empty_partition_and_resumes_after_crash(
    spark, lake, monkeypatch
):
    table = lake.table(DailyTable, "area", "t")
    table.create(create_df(spark, DATED_SCHEMA).schema)
    table.append(create_df(spark, DATED_SCHEMA, (1, day(0)), (2, day(1)), (3, day(2))))

    def move_to_second_day():
        days = [day(0), day(1)]
        moved_df = table.read_days(days).selectExpr(
            "k * 10 AS k", f"DATE'{day(1)}' AS event_day"
        )
        table.replace_days("move", days, moved_df)

    def delete_partition_then_fail(*_):
        for file in Path(table.data.uri, f"event_day={day(1)}").iterdir():
            file.unlink()
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "_overwrite", delete_partition_then_fail)
        move_to_second_day()
    with pytest.raises(IncompleteWrite):
        table.replace_days("other", [day(2)], table.read_days([day(2)]))
    move_to_second_day()
    move_to_second_day()
    assert collect_sorted_rows(table.read()) == [
        (10, day(1)),
        (20, day(1)),
        (3, day(2)),
    ]


def test_partitioned_table_is_created_idempotently_and_can_be_reregistered(spark, lake):
    df = create_df(
        spark, "v int, country string, year int", (1, "004", 2023), (2, None, 2024)
    )
    first = f"{lake.database}.first"
    second = f"{lake.database}.second"
    create_database(spark, lake.database)
    create_table(spark, first, lake.storage, df.schema, ["country", "year"])
    assert spark.table(first).dtypes == df.dtypes and spark.table(first).isEmpty()
    df.write.insertInto(first)
    create_table(spark, first, lake.storage, df.schema, ["country", "year"])
    register(spark, second, lake.storage, df.schema, ["country", "year"])
    assert (
        collect_sorted_rows(spark.table(first))
        == collect_sorted_rows(spark.table(second))
        == collect_sorted_rows(df)
    )


def test_replace_table_overwrites_schema_even_after_catalog_loss(spark, lake):
    replace_table(numbers(spark, 1), lake.database, "t")
    replace_table(create_df(spark, "s string", ("a",)), lake.database, "t")
    assert collect_sorted_rows(spark.table(f"{lake.database}.t")) == [("a",)]
    reset_catalog(lake)
    replace_table(numbers(spark, 2), lake.database, "t")
    assert collect_sorted_rows(spark.table(f"{lake.database}.t")) == [(2,)]


def test_create_does_not_drop_managed_table_with_same_name(spark, lake):
    spark.sql(f"CREATE DATABASE {lake.database}")
    numbers(spark, 1).write.saveAsTable(f"{lake.database}.t")
    with pytest.raises(ValueError, match="managed"):
        lake.table(AppendTable, "area", "t").create(numbers(spark).schema)
    assert collect_sorted_rows(spark.table(f"{lake.database}.t")) == [(1,)]


def test_export_overwrites_only_its_own_snapshot(spark, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").write_text("keep")
    for number in (0, 1):
        df = create_df(spark, DATED_SCHEMA, (number, day(number)))
        export_path = export_snapshot(df, str(tmp_path), "ours", ["event_day"])
    assert collect_sorted_rows(spark.read.parquet(export_path)) == [(1, day(1))]
    with pytest.raises(FileExistsError):
        export_snapshot(df, str(tmp_path), "theirs")
    assert (tmp_path / "theirs" / "notes.txt").exists()


def test_failed_export_preserves_previous_snapshot(spark, tmp_path):
    export_path = export_snapshot(numbers(spark, 1), str(tmp_path), "ours")
    with pytest.raises(Exception, match="made-up failure"):
        export_snapshot(inject_failure(spark.range(2).toDF("k")), str(tmp_path), "ours")
    assert collect_sorted_rows(spark.read.parquet(export_path)) == [(1,)]
    for number in (2, 3, 4):
        export_snapshot(numbers(spark, number), str(tmp_path), "ours")
    assert collect_sorted_rows(spark.read.parquet(export_path)) == [(4,)]
    assert len({file.parent for file in tmp_path.rglob("*.parquet")}) == 2


@pytest.mark.parametrize(("moves", "shown"), [(1, 1), (2, 2), (3, 2)])
def test_interrupted_swap_recovers_complete_snapshot(
    spark, lake, monkeypatch, moves, shown
):
    replace_table(numbers(spark, 1), lake.database, "t", lake.storage)
    allowed_moves = iter(range(moves))
    move_to = Location.move_to
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Location, "move_to", lambda *args: (next(allowed_moves), move_to(*args))
        )
        replace_table(numbers(spark, 2), lake.database, "t", lake.storage)
    reset_catalog(lake)
    assert collect_sorted_rows(
        recover_table(spark, lake.database, "t", lake.storage)
    ) == [(shown,)]


@pytest.mark.parametrize("chosen, codec", [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_configured(
    spark, lake, configure, chosen, codec
):
    configure({"spark.sql.parquet.compression.codec": chosen} if chosen else {})
    df = create_df(spark, DATED_SCHEMA, (1, day(0)))
    table_types = {
        "appended": AppendTable,
        "snapshot": SnapshotTable,
        "daily": DailyTable,
    }
    appended, snapshot, daily = (
        lake.table(cls, "area", name) for name, cls in table_types.items()
    )
    for table in (appended, snapshot, daily):
        table.create(df.schema)
    appended.append("first", df)
    snapshot.replace("first", df)
    daily.append(df)
    export_snapshot(df, lake.exports, "export")
    footers = [pq.read_metadata(file) for file in Path(lake.storage).rglob("*.parquet")]
    codecs = [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ]
    assert codecs == [codec] * 4
