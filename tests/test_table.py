import json
import random
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import (
    col,
    count,
    lit,
    raise_error,
    spark_partition_id,
    when,
    xxhash64,
    year,
)

from tests.compare import assert_same_rows
from tests.conftest import configured
from tests.rows import create_df, collect_sorted
from tilth.sources.export import Export
from tilth.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    scratch_path,
    get_checkpoint_dir,
)
from tilth.sources.table import (
    Partitioning,
    IdempotencyKey,
    SchemaMismatchError,
    Table,
    TableNotFoundError,
    read_table,
)

SCHEMA = "id int, label string, value double"
LABELS = [None, "", " ", "01", "1", "Rice", "rice", "a/b=c%20", "jalapeño", "x" * 400]
LABELS += ["~null", "__HIVE_DEFAULT_PARTITION__"]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), Partitioning("label"))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, list(values))


def test_round_trip_preserves_partition_values_and_column_order(table, rows):
    records = [(i, label, 0.5) for i, label in enumerate(LABELS)]
    version = table.overwrite(rows(*records))
    assert (version.rows_written, len(version.folders)) == (len(LABELS), len(LABELS))
    assert table.read().dtypes == [
        ("id", "int"),
        ("label", "string"),
        ("value", "double"),
    ]
    assert collect_sorted(table.read()) == records


@pytest.mark.parametrize("label", LABELS, ids=range(len(LABELS)))
def test_reading_one_partition_opens_only_its_files(table, rows, label):
    table.overwrite(rows((1, label, 1.0), (2, "other", 2.0)))
    partition_df = table.read(only=[label])
    assert collect_sorted(partition_df) == [(1, label, 1.0)]
    assert len(partition_df.inputFiles()) == 1


@pytest.mark.parametrize(
    ("wanted", "ids", "files"),
    [("day = date '2025-07-02'", [2, 12], 2), ("day > '2025-07-07'", [8, 9], 2)],
)
def test_date_filter_prunes_partitions_across_appends(
    spark, tmp_path, wanted, ids, files
):
    table = Table(spark, str(tmp_path / "kind=daily"), Partitioning("day"))
    first_batch = [(None, 0), *((date(2025, 7, day), day) for day in range(1, 10))]
    second_batch = [(date(2025, 7, 2), 12), (date(1500, 3, 1), 13)]
    for batch in (first_batch, second_batch):
        table.append(create_df(spark, "day date, id int", batch))
    assert_same_rows(
        table.read(), create_df(spark, "day date, id int", first_batch + second_batch)
    )
    filtered_df = table.read().filter(wanted)
    assert sorted(row.id for row in filtered_df.collect()) == ids
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == files


def test_round_trip_preserves_extreme_and_null_partition_dates(spark, tmp_path):
    days_df = spark.sql(
        "select make_date(year, 1, 1) as day from values (2025), (12345), (-1), (null) as years(year)"
    )
    table = Table(spark, str(tmp_path / "daily"), Partitioning("day"))
    table.overwrite(days_df)
    assert {row[0] for row in table.read().select(year("day")).collect()} == {
        2025,
        12345,
        -1,
        None,
    }


def test_reads_have_snapshot_isolation(table, rows):
    table.overwrite(rows((0, "a", 0.0)))
    snapshot_df = table.read()
    for i in range(1, 6):
        table.overwrite(table.read().withColumn("id", lit(i)))
        assert table.version().number == i
    assert collect_sorted(snapshot_df, "id") == [(0,)]
    assert [
        table.read(version.number).first().id for version in table.history()
    ] == list(range(6))


def test_schema_change_requires_replace_schema(table, rows):
    table.overwrite(rows((1, "a", 1.0)))
    extra_column_df = rows((2, "b", 2.0)).withColumn("extra", lit(1))
    for changed_df in (
        extra_column_df,
        extra_column_df.drop("extra", "value"),
        rows().withColumn("id", lit("text")),
    ):
        with pytest.raises(SchemaMismatchError):
            table.overwrite(changed_df)
    with pytest.raises(SchemaMismatchError):
        table.append(extra_column_df)
    assert table.version().number == 0
    table.overwrite(extra_column_df, replace_schema=True)
    assert (collect_sorted(table.read(0)), collect_sorted(table.read())) == (
        [(1, "a", 1.0)],
        [(2, "b", 2.0, 1)],
    )


def test_failed_write_is_not_visible_to_readers(spark, table, rows):
    failing_df = rows((1, "a", 1.0), (2, "b", 2.0)).withColumn(
        "value",
        when(col("id") == 2, raise_error("made-up failure")).otherwise(col("value")),
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(failing_df)
    with pytest.raises(TableNotFoundError):
        read_table(spark, table.path)
    table.overwrite(rows((3, "a", 3.0)))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_partitions(failing_df, ["a", "b"])
    assert collect_sorted(table.read()) == [(3, "a", 3.0)]


def test_draft_can_be_audited_and_is_not_visible_until_published(table, rows):
    table.overwrite(rows((1, "a", 1.0)))
    stale_draft = table.draft(rows((2, "a", 2.0)))
    draft = table.draft(rows((3, "a", 3.0)))
    assert (
        collect_sorted(table.read(), "id"),
        collect_sorted(table.rows_of(draft), "id"),
    ) == ([(1,)], [(3,)])
    assert draft.published_at is None and table.publish(draft).published_at
    with pytest.raises(FileExistsError):
        table.publish(stale_draft)
    assert collect_sorted(table.read(), "id") == [(3,)]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    source_df = spark.range(50_000, numPartitions=2).withColumn(
        "label", (col("id") % 3).cast("string")
    )
    flaky_df = source_df.mapInArrow(fail_first_attempt, source_df.schema)
    unshuffled_table = Table(spark, table.path, Partitioning("label", rebalance=False))
    assert unshuffled_table.overwrite(flaky_df).rows_written == 50_000
    assert_same_rows(table.read(), source_df)
    checkpointed_df, metrics = checkpoint_with_metrics(flaky_df, rows=count("*"))
    assert metrics["rows"] == checkpointed_df.count() == 50_000


def test_large_files_among_many_small_files_are_read_by_different_tasks(
    spark, table, tmp_path
):
    label = when(col("id") < 100, col("id")).otherwise(col("id") % 4).cast("string")
    table.overwrite(
        spark.range(400_000).select(label.alias("label"), xxhash64("id").alias("value"))
    )
    target_table = Table(spark, str(tmp_path / "copy"))
    with configured(spark, {"spark.sql.files.minPartitionNum": "8"}):
        target_table.overwrite(table.read().withColumn("task", spark_partition_id()))
    assert (
        max(
            row_count
            for _, row_count in target_table.read().groupBy("task").count().collect()
        )
        < 150_000
    )


def test_unused_folders_excludes_folders_of_retained_versions(table, rows):
    first_version = table.overwrite(rows((1, "a", 1.0), (2, "b", 2.0)))
    table.replace_partitions(rows((1, "a", 9.0)), ["a"])
    table.draft(rows((3, "c", 3.0)))
    assert table.unused_folders(keep=2) == []
    assert table.unused_folders(keep=1) == [f"{table.path}/{first_version.folders[0]}"]
    with pytest.raises(ValueError):
        table.unused_folders(keep=0)


def test_conflicting_concurrent_write_is_rejected(table, rows):
    table.overwrite(rows((1, "a", 1.0)))

    def merge_with_concurrent_append(existing_df, new_df):
        table.append(rows((2, "a", 2.0)))
        return new_df

    with pytest.raises(FileExistsError):
        table.rewrite(
            lambda name: True, rows((3, "a", 3.0)), merge_with_concurrent_append
        )
    assert collect_sorted(table.read(), "id") == [(1,), (2,)]


def test_replace_partitions_preserves_other_partitions(table, rows):
    before = table.overwrite(
        rows((1, "rice", 1.0), (2, "Rice", 2.0), (3, None, 3.0), (4, "maize", 4.0))
    )
    after = table.replace_partitions(
        rows((5, "rice", 5.0), (6, "okra", 6.0)), ["rice", "maize"]
    )
    assert collect_sorted(table.read(), "id") == [(2,), (3,), (5,)]
    assert len(set(before.folders) & set(after.folders)) == 2


@pytest.mark.parametrize(
    "partitioning", [None, Partitioning("label"), Partitioning("id", buckets=4)]
)
def test_upsert_inserts_updates_and_deletes(spark, tmp_path, rows, partitioning):
    table = Table(spark, str(tmp_path / "table"), partitioning)
    table.upsert(
        rows((1, "a", 1.0), (None, "a", 2.0), (3, "b", 3.0), (4, "c", 4.0)), ["id"]
    )
    changes_df = rows((None, "a", 20.0), (3, "b", None), (5, None, 5.0)).withColumn(
        "gone", col("value").isNull()
    )
    for _ in range(2):
        table.upsert(changes_df, ["id"], deleted="gone")
        assert collect_sorted(table.read()) == [
            (None, "a", 20.0),
            (1, "a", 1.0),
            (4, "c", 4.0),
            (5, None, 5.0),
        ]


def test_upsert_writes_only_incoming_rows(table, rows):
    table.overwrite(rows((1, "a", 1.0), (2, "a", 2.0), (3, "b", 3.0)))
    assert table.upsert(rows((1, "a", 9.0)), ["id"]).rows_written == 1
    assert collect_sorted(table.read(only=["a"]), "value") == [(2.0,), (9.0,)]
    with pytest.raises(ValueError, match="other keys"):
        table.upsert(rows(), ["label"])


def test_segment_merge_does_not_restore_updated_or_deleted_rows(table, rows):
    rng, expected = random.Random(0), [(key, "ab"[key % 2], 0.0) for key in range(30)]
    table.overwrite(rows(*expected))
    for step in range(1, 20):
        keys = rng.sample(range(40), 4)
        new_rows = [(key, "ab"[key % 2], float(step)) for key in keys]
        if step % 3:
            version = table.upsert(
                rows(*new_rows).withColumn("gone", col("id") == keys[0]),
                ["id"],
                deleted="gone",
            )
            expected = [row for row in expected if row[0] not in keys] + new_rows[1:]
        else:
            version = table.append(rows(*new_rows))
            expected += new_rows
        assert len(version.segments) <= 7 and collect_sorted(table.read()) == sorted(
            expected
        )
    assert not set(table.version(0).folders) & set(version.folders)


def test_reads_legacy_version_file_without_segments(table, rows):
    folders = table.overwrite(rows((1, "a", 1.0))).folders
    metadata = json.loads(Path(table.path, "_versions/0000000000.json").read_text())
    del metadata["segments"], metadata["keys"]
    Path(table.path, "_versions/0000000001.json").write_text(
        json.dumps(metadata | {"number": 1, "folders": folders})
    )
    assert collect_sorted(table.read(1)) == [(1, "a", 1.0)]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_export_writes_one_version_and_overwrites_only_its_own_files(
    spark, table, rows, tmp_path, file_format
):
    table.overwrite(rows((1, "", 1.0), (2, None, 2.0)))
    table.upsert(rows((1, "", 9.0)), ["id"])
    export = Export(str(tmp_path / "export"), file_format)
    for version_number in (0, None):
        export.write(table, version_number)
        assert_same_rows(
            spark.read.load(export.target, file_format), table.read(version_number)
        )
    with pytest.raises(Exception, match="already exists"):
        Export(export.target).write(table)


def test_append_skips_repeated_idempotency_keys(table, rows):
    for key in [
        IdempotencyKey("feed", 0),
        IdempotencyKey("feed", 1),
        IdempotencyKey("other"),
        IdempotencyKey("feed", 0),
        IdempotencyKey("other"),
    ]:
        table.append(rows((1, "a", 1.0)), once=key)
    assert table.read().count() == 3


def test_compaction_preserves_rows_and_idempotency_keys(table, rows):
    for batch_id in range(3):
        table.append(rows((batch_id, "a", 1.0)), once=IdempotencyKey("feed", batch_id))
    assert table.compact().holds(IdempotencyKey("feed", 2))
    assert collect_sorted(table.read(), "id") == [(0,), (1,), (2,)]
    assert len(table.read().inputFiles()) == 1


def test_empty_table_preserves_columns(table, rows):
    assert table.overwrite(rows()).rows_written == 0
    assert (table.read().columns, table.read().count()) == (["id", "label", "value"], 0)


def test_reads_plain_parquet_and_raises_on_missing_table_or_version(
    spark, tmp_path, table, rows
):
    rows((1, "a", 1.0)).write.parquet(str(tmp_path / "plain"))
    assert collect_sorted(read_table(spark, str(tmp_path / "plain"))) == [(1, "a", 1.0)]
    with pytest.raises(TableNotFoundError):
        read_table(spark, str(tmp_path / "absent"))
    table.overwrite(rows())
    with pytest.raises(TableNotFoundError):
        table.read(1)


def test_intermediate_data_uses_shared_checkpoint_dir(spark):
    shared_dir = get_checkpoint_dir(spark).removeprefix("file:")
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(checkpoint_dir.iterdir())
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.iterdir()) - before
    assert checkpointed_df.count() == 3
    assert checkpoint_dir.is_relative_to(shared_dir)
    assert shared_dir in scratch_path(spark, "table")


def test_cluster_requires_configured_checkpoint_dir():
    session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert get_checkpoint_dir(session) == "hdfs:///shared"
