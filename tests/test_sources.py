from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from campustally.sources.scratch import materialize, new_scratch_folder
from campustally.sources.sizes import BROADCAST_LIMIT
from campustally.sources.stored import StoredTable, keep_latest_by
from campustally.sources.tables import create_dataframe
from tests.comparing import assert_same_rows

DAILY_SCHEMA = "day date, n bigint"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    path = new_scratch_folder(spark, "test").path
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local[4]"])
def test_scratch_folder_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_broadcast_threshold_applies_to_uncompressed_size(spark, configure):
    configure({BROADCAST_LIMIT: "1000000"})
    compressible_df = spark.range(1000).select(
        F.array(F.struct(F.repeat(F.lit("x"), 2000))).alias("a")
    )
    assert not materialize(compressible_df, "test").is_small
    assert materialize(spark.range(1000), "test").is_small


def test_stored_table_replaces_only_specified_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), DAILY_SCHEMA, "day")
    table.replace(
        1, create_dataframe(spark, [(MONDAY, 1), (TUESDAY, 2), (None, 3)], DAILY_SCHEMA)
    )
    monday_files = table.read([MONDAY]).inputFiles()
    table.replace(
        5, create_dataframe(spark, [(TUESDAY, 7)], DAILY_SCHEMA), [TUESDAY, None]
    )

    reopened = StoredTable(spark, str(tmp_path), DAILY_SCHEMA, "day")
    assert_same_rows(reopened.read(), [(MONDAY, 1), (TUESDAY, 7)])
    assert reopened.read([MONDAY]).inputFiles() == monday_files
    assert reopened.holds(5) and not reopened.holds(6)


def test_stored_table_is_unchanged_by_failed_or_conflicting_write(spark, tmp_path):
    table, concurrent_writer = (
        StoredTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    table.replace(1, spark.range(2))
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('disk on fire')) AS id"
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(2, failing_df)
    with pytest.raises(FileExistsError):
        concurrent_writer.replace(3, spark.range(5))
    with pytest.raises(ValueError, match="not after"):
        table.append(1, spark.range(5))
    assert_same_rows(
        StoredTable(spark, str(tmp_path), "id bigint").read(), [(0,), (1,)]
    )


def test_stored_table_compacts_small_writes_and_deletes_only_its_own_files(
    spark, tmp_path
):
    def open_table():
        return StoredTable(
            spark, str(tmp_path), "key int, n bigint", combine=keep_latest_by("key")
        )

    open_table().append(0, create_dataframe(spark, [(9, 1)], "key int, n bigint"))
    (earlier_write,) = (tmp_path / "data").iterdir()
    table = open_table()
    for n in range(1, 19):
        table.append(n, create_dataframe(spark, [(n % 2, n)], "key int, n bigint"))
    assert_same_rows(open_table().read(), [(9, 1), (0, 18), (1, 17)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) < 5
    assert len(list((tmp_path / "data").iterdir())) < 6 and earlier_write.exists()
