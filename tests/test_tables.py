"""Tests that table writes are atomic, rewrite only affected data and never delete files."""

import csv

import pytest
from pyspark import TaskContext

from marketloom.operators.keys import Lookup
from marketloom.schemas import BIGINT, DATE, DOUBLE, TEXT, struct
from marketloom.sources.exports import export_csv, read_csv
from marketloom.sources.inputs import create_dataframe
from marketloom.sources.layout import Layout
from marketloom.sources.tables import Table
from tests.support import assert_rows_equal, day, rows_of

SCHEMA = struct(k=TEXT, v=BIGINT)
INITIAL_ROWS = [(f"key {n}", n) for n in range(20)] + [(None, 0)]


@pytest.fixture
def table(spark, tmp_path):
    bucketed_table = Table(
        spark, str(tmp_path / "table"), SCHEMA, Layout(bucket_by="k", buckets=4)
    )
    return bucketed_table.replace(create_dataframe(spark, INITIAL_ROWS, SCHEMA))


def test_read_raises_until_table_is_created(spark, tmp_path):
    new_table = Table(spark, str(tmp_path), SCHEMA)
    with pytest.raises(FileNotFoundError):
        new_table.read()
    assert new_table.create().create().version().number == 1
    assert new_table.read().schema == SCHEMA and new_table.read().isEmpty()


def test_replacing_keys_rewrites_only_their_buckets(spark, table):
    old_locations = set(table.locations())
    snapshot_df = table.read()
    keys_df = create_dataframe(spark, [("key 1",), ("key 2",)], struct(k=TEXT))
    table.replace_keys(
        Lookup(keys_df), create_dataframe(spark, [("key 1", 7)] * 2, SCHEMA)
    )
    assert_rows_equal(
        table.read(), [INITIAL_ROWS[0], ("key 1", 7), ("key 1", 7), *INITIAL_ROWS[3:]]
    )
    assert len(old_locations & set(table.locations())) >= 2
    assert set(table.unused_locations()) == old_locations - set(table.locations())
    assert_rows_equal(snapshot_df, INITIAL_ROWS)
    assert rows_of(spark.sql(table.as_sql())) == rows_of(table.read())


def test_replace_keys_defers_rewrite_until_patch_limit_is_exceeded(spark, table):
    patched_table = Table(
        spark, table.path, SCHEMA, Layout(bucket_by="k", buckets=4, patches=3)
    )
    initial_folders, expected = set(table.version().folders), INITIAL_ROWS
    replacements = [
        (range(10), [("key 1", 7)] * 2),
        ([1, 15], [("key 15", 8)]),
        ([15, 16], []),
    ]
    for key_ids, rows in replacements:
        keys = [(f"key {n}",) for n in key_ids] + [(None,)]
        lookup = Lookup(create_dataframe(spark, keys, struct(k=TEXT)))
        patched_table.replace_keys(lookup, create_dataframe(spark, rows, SCHEMA))
        expected = [row for row in expected if row[:1] not in keys[:-1]] + rows
        assert_rows_equal(table.read(), expected)
        assert initial_folders <= set(
            table.version().folders
        ) and table.version().rows_written == len(rows)
    assert_rows_equal(spark.sql(table.as_sql()), expected)
    (empty_write_path,) = table.unused_locations()
    assert spark.read.parquet(empty_write_path).isEmpty()
    with pytest.raises(ValueError, match="replaced rows"):
        table.locations()

    reinserted_df = create_dataframe(spark, [("key 1", 9)], SCHEMA)
    patched_table.replace_keys(Lookup(reinserted_df.select("k")), reinserted_df)
    assert_rows_equal(spark.read.parquet(*table.locations()), [*expected, ("key 1", 9)])


def test_replace_keys_merges_immediately_when_keys_exceed_broadcast_limit(
    spark, table, no_broadcasts
):
    patched_table = Table(
        spark, table.path, SCHEMA, Layout(bucket_by="k", buckets=4, patches=3)
    )
    update_df = create_dataframe(spark, [("key 0", 9)], SCHEMA)
    patched_table.replace_keys(Lookup(update_df.select("k")), update_df)
    assert_rows_equal(
        spark.read.parquet(*table.locations()), [("key 0", 9), *INITIAL_ROWS[1:]]
    )


def test_oversized_buckets_split_on_rewrite(spark, tmp_path):
    layout = Layout(bucket_by="k", buckets=2, bucket_bytes=5000)
    target_table = Table(spark, str(tmp_path), SCHEMA, layout)
    df = spark.range(4000).selectExpr("string(id) AS k", "id AS v")
    target_table.replace(df)
    for value in (-1, -2):
        update_df = create_dataframe(spark, [("7", value)], SCHEMA)
        target_table.replace_keys(Lookup(update_df.select("k")), update_df)
    bucket_counts = {
        partition.buckets for partition in target_table.version().folders.values()
    }
    assert min(bucket_counts) == 2 and max(bucket_counts) >= 8
    assert target_table.version().rows_written < 4000 / 6
    assert rows_of(target_table.read()) == rows_of(
        df.selectExpr("k", "IF(v = 7, -2, v) AS v")
    )


def test_failed_write_or_validation_leaves_table_unchanged(table):
    def fail_validation(uncommitted_df):
        raise ValueError(f"{uncommitted_df.count()} rows refused")

    with pytest.raises(Exception, match="task lost"):
        table.replace(
            table.read().selectExpr("k", "IF(v = 9, raise_error('task lost'), v) AS v")
        )
    with pytest.raises(ValueError, match="3 rows refused"):
        table.replace(table.read().limit(3), fail_validation)
    assert_rows_equal(table.read(), INITIAL_ROWS)
    (rejected_path,) = table.unused_locations()
    assert table.spark.read.parquet(rejected_path).count() == 3


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "string(id) AS k", "id AS v"
    )
    target_table = Table(spark, str(tmp_path), SCHEMA).replace(
        df.mapInArrow(fail_once, SCHEMA)
    )
    assert target_table.version().rows_written == 50_000
    assert rows_of(target_table.read()) == rows_of(df)


def test_latest_version_is_found_after_old_versions_are_deleted(spark, tmp_path):
    target_table = Table(spark, str(tmp_path), SCHEMA)
    for row in INITIAL_ROWS[:12]:
        target_table.append(create_dataframe(spark, [row], SCHEMA))
    for old_version_file in sorted(tmp_path.glob("versions/*.json"))[:-1]:
        assert target_table.version().number == 12
        old_version_file.unlink()
    assert_rows_equal(target_table.read(), INITIAL_ROWS[:12])


def test_conflicting_concurrent_write_is_rejected(table):
    def merge_with_concurrent_append(existing_df):
        table.append(existing_df.filter("v = 5"))
        return existing_df.limit(0)

    with pytest.raises(FileExistsError):
        table.merge(table.read(), merge_with_concurrent_append)
    assert_rows_equal(table.read(), [*INITIAL_ROWS, INITIAL_ROWS[5]])


def test_writes_are_idempotent_per_batch_id(spark, table):
    batch_df = create_dataframe(spark, [("new", 1)], SCHEMA)
    table.append(batch_df, batch_id=0).compact().append(batch_df, batch_id=0)
    table.merge(batch_df, batch_df.union, batch_id=1).merge(
        batch_df, batch_df.union, batch_id=1
    )
    assert_rows_equal(table.read(), [*INITIAL_ROWS, ("new", 1), ("new", 1)])


def test_csv_export_round_trips_and_overwrites(spark, tmp_path):
    schema = struct(name=TEXT, number=DOUBLE, date=DATE)
    names = [
        "",
        None,
        " padded ",
        'a,"b"',
        "two\r\nlines",
        "\\",
        "#x",
        "null",
        "株",
        "\0",
        "a\0b",
    ]
    rows = [(name, 0.1 + 0.2, day("2000-02-29")) for name in names] + [
        ("z", None, None)
    ]
    df = create_dataframe(spark, rows, schema)
    export_csv(df.limit(2), str(tmp_path))
    assert rows_of(export_csv(df, str(tmp_path))) == rows_of(df)


def test_any_csv_reader_sees_only_the_latest_export(spark, tmp_path):
    def read_csv_lines() -> list[list[str]]:
        files = sorted(tmp_path.rglob("*.csv"))
        return [
            line for file in files for line in csv.reader(file.read_text().splitlines())
        ]

    df = spark.range(0, 9, 1, 3).selectExpr("'old' AS k", "id AS v")
    export_csv(df, str(tmp_path))
    with pytest.raises(Exception, match="task lost"):
        export_csv(
            df.selectExpr("k", "IF(v = 8, raise_error('task lost'), 0) v"),
            str(tmp_path),
        )
    assert rows_of(read_csv(spark, str(tmp_path), SCHEMA)) == rows_of(df)
    export_csv(create_dataframe(spark, [("new", 1)], SCHEMA), str(tmp_path))
    assert_rows_equal(spark.read.csv(str(tmp_path), header=True), [("new", "1")])
    assert export_csv(df.filter("false"), str(tmp_path)).isEmpty()
    assert read_csv_lines() == [["k", "v"]] * 3


def test_plain_csv_header_must_match_schema(spark, tmp_path):
    (tmp_path / "good.csv").write_text("k,v\na,1\n")
    (tmp_path / "swapped.csv").write_text("v,k\n1,2\n")
    assert_rows_equal(read_csv(spark, f"{tmp_path}/good.csv", SCHEMA), [("a", 1)])
    with pytest.raises(Exception, match="header"):
        read_csv(spark, f"{tmp_path}/swapped.csv", SCHEMA).collect()
