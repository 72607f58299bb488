"""Tests for working directories, Parquet tables and batch commits."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, raise_error, upper

from reelmart.storage.commits import (
    TableChange,
    CommitLog,
    CommittedTable,
    UpsertTable,
    commit,
)
from reelmart.storage.folders import StoragePath, shared_root, materialize
from reelmart.storage.parquet import overwrite_date_partitions, write_table
from tests.comparing import assert_same_rows

SCHEMA = "value string, date date"
MONDAY, TUESDAY, WEDNESDAY = (date(2026, 4, day) for day in (6, 7, 8))


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, frame) -> CommittedTable:
    committed_table = CommittedTable(spark, str(tmp_path), SCHEMA, by_date=True)
    committed_table.append(0, frame(("a", MONDAY), ("b", TUESDAY), ("c", None)))
    return committed_table


def test_materialize_writes_to_shared_root_and_avoids_recomputation(spark):
    materialized_df = materialize(
        spark.range(5).select(
            expr("reflect('java.util.UUID', 'randomUUID')").alias("token")
        )
    )
    assert all(
        shared_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df, materialized_df.select("token"))


def test_write_table_removes_stale_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for row in [("old", MONDAY), ("new", TUESDAY)]:
        stored_df = write_table(
            session.createDataFrame([row], SCHEMA),
            str(tmp_path / "table"),
            by_date=True,
        )
    assert_same_rows(stored_df, [("new", TUESDAY)])


def test_overwrite_date_partitions_clears_target_dates_without_new_rows(
    spark, tmp_path, frame
):
    path = str(tmp_path / "table")
    write_table(
        frame(("a", MONDAY), ("b", TUESDAY), ("c", WEDNESDAY), ("d", None)),
        path,
        by_date=True,
    )
    overwrite_date_partitions(
        frame(("new", MONDAY), ("out of range", WEDNESDAY)), path, [MONDAY, TUESDAY]
    )
    assert_same_rows(
        spark.read.parquet(path), [("new", MONDAY), ("c", WEDNESDAY), ("d", None)]
    )


def test_commit_log_rejects_duplicate_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.write(0, "first")
    with pytest.raises(FileExistsError):
        log.write(0, "second")
    assert (log.last(), log.read(0)) == (0, "first")


def test_replace_overwrites_only_target_partitions_and_can_read_from_them(table):
    table.replace(
        1,
        table.read([MONDAY, None]).withColumn("value", upper("value")),
        [MONDAY, None],
    )
    assert_same_rows(table.read(), [("A", MONDAY), ("b", TUESDAY), ("C", None)])
    assert table.dates(batch=0) == [TUESDAY]


def test_append_skips_replayed_batch_and_rejects_out_of_order_batch(table, frame):
    table.append(0, frame(("again", MONDAY)))
    table.append(2, frame(("d", MONDAY)))
    with pytest.raises(ValueError, match="batch 1"):
        table.append(1, frame(("too late", MONDAY)))
    assert_same_rows(table.read([MONDAY]), [("a", MONDAY), ("d", MONDAY)])


def test_failed_batch_leaves_table_unchanged(table, frame):
    failing_df = frame(("x", MONDAY)).withColumn(
        "value", raise_error("made-up fault").cast("string")
    )
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(1, failing_df)
    assert table.read().count() == 3
    table.replace(1, frame(("x", MONDAY)))
    assert_same_rows(table.read(), [("x", MONDAY)])


def test_upsert_compaction_preserves_table_contents(spark, tmp_path):
    def sum_counts_by_key(df):
        return df.groupBy("key").agg(F.sum("count").alias("count"))

    schema = "key int, count bigint"
    totals = UpsertTable(
        spark, str(tmp_path), schema, sum_counts_by_key, compact_after=2
    )
    for batch_id in (0, 1, 2, 2, 3):
        totals.upsert(
            batch_id, spark.createDataFrame([(batch_id % 2, 1), (9, 1)], schema)
        )
    assert_same_rows(totals.read(), [(0, 2), (1, 2), (9, 4)])
    assert totals.live_folders() == ["batch=2", "batch=2_1", "batch=3"]


@pytest.mark.parametrize("pointer", ["", "[3, 7]"])
def test_finds_last_commit_when_pointer_is_empty_or_references_missing_commit(
    spark, tmp_path, pointer
):
    log = CommitLog(spark, str(tmp_path))
    for batch_id in (3, 1):
        log.write(batch_id, batch_id)
    assert log.last() == 3
    StoragePath(spark, f"{tmp_path}/_last").overwrite_text(pointer)
    assert log.last() == 3


def test_live_folder_count_stays_bounded_over_200_batches_without_listing_commits(
    table, frame, monkeypatch
):
    empty_df, written_folders = frame(), []
    monkeypatch.setattr(table, "_scan", lambda _: empty_df)
    monkeypatch.setattr(
        table,
        "_write",
        lambda folder, _: written_folders.append(folder) or [f"{folder}/date={MONDAY}"],
    )
    monkeypatch.delattr(StoragePath, "names")
    for batch_id in range(1, 201):
        table.append(batch_id, empty_df)
        assert len(table.live_folders()) <= 2 + 3 * table.compact_after
    assert len(written_folders) < 230


def test_partition_compaction_preserves_rows_and_sql_reflects_latest_commit(
    spark, table, frame
):
    table.compact_after = 2
    query = table.sql()
    for batch_id in range(1, 4):
        table.append(batch_id, frame((str(batch_id), MONDAY)))
    table.replace(4, frame(("new", None)), [None])
    expected = [*((value, MONDAY) for value in "a123"), ("b", TUESDAY), ("new", None)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(spark.sql(query), expected)
    assert (
        f"batch=0/date={TUESDAY}" in table.live_folders()
        and f"batch=0/date={MONDAY}" not in table.live_folders()
    )


def test_tables_sharing_a_log_commit_atomically(spark, tmp_path, frame):
    log = CommitLog(spark, str(tmp_path / "log"))
    first, second = (
        CommittedTable(spark, str(tmp_path / name), SCHEMA, log=log)
        for name in ("first", "second")
    )
    failing_df = frame(("x", MONDAY)).withColumn(
        "value", raise_error("made-up fault").cast("string")
    )
    with pytest.raises(Exception, match="made-up fault"):
        commit(
            0, TableChange(first, frame(("a", MONDAY))), TableChange(second, failing_df)
        )
    assert first.read().isEmpty()
