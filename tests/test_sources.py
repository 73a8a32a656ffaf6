"""Tests for API response and CSV line validation, CSV round trips, and the snapshot table."""

import csv
import math

import pytest
from pyspark.sql.functions import assert_true, col, expr, lit

from airshed.queries.ingest import validate_responses
from airshed.schema import (
    AIR_MEASURES,
    DATASET_MEASURES,
    FEEDS,
    InputError,
    dataset_schema,
)
from airshed.sources import csv_files, snapshots
from airshed.sources.snapshots import PartitionLayout, SnapshotTable
from airshed.sources.tables import read_table
from tests import awkward
from tests.compare import assert_same_rows


def test_validation_classifies_each_invalid_response_body(spark, awkward_dir):
    responses_df = read_table(spark, awkward_dir, "api_responses").filter(
        "location_id >= 0"
    )
    validated_df = validate_responses(spark, awkward_dir).join(
        responses_df.drop("feed"), "response_id"
    )
    expected = {
        (feed, *case)
        for feed in FEEDS
        for case in awkward.make_response_body_cases(feed)
    }
    assert set(validated_df.select("feed", "body", "verdict").collect()) == expected


@pytest.mark.parametrize("dataset", DATASET_MEASURES)
def test_validation_classifies_each_invalid_csv_line(spark, dataset):
    cases = awkward.make_csv_line_cases(dataset)
    lines_df = spark.createDataFrame([(text,) for text, _ in cases], "line_text string")
    assert_same_rows(
        csv_files.parse_lines(lines_df, dataset).select("line_text", "verdict"), cases
    )


def test_csv_round_trip_preserves_names_numbers_and_timestamps(spark, tmp_path):
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, 57.0, None, math.nan]
    names = [
        *awkward.EDGE_CASE_NAMES,
        '"',
        '""',
        " ",
        "\r",
        "\ttab",
        "#hash",
        "null",
        'a\\"b',
    ]
    rows = [(awkward.at(2020, 1, 1, 5), name, 1e-9, -0.5, *numbers) for name in names]
    path = str(tmp_path / "csv")

    n_rows = csv_files.write_csv(
        spark.createDataFrame(rows, dataset_schema("air")), path, "air"
    )

    assert n_rows == len(rows)
    expected = [(*row[:-1], None) for row in rows]
    assert_same_rows(
        csv_files.read_csv(spark, path, dataset_schema("air")), expected, tolerance=0
    )
    records = []
    for part_path in (tmp_path / "csv").glob("*.csv"):
        with part_path.open(newline="") as file:
            records += csv.DictReader(file)
    assert sorted(record["city"] for record in records) == sorted(names)
    assert {record["timestamp_utc"] for record in records} == {
        "2020-01-01 05:00:00+00:00"
    }
    assert {record[name] for record in records for name in AIR_MEASURES[-2:]} == {""}


def test_read_csv_rejects_incomplete_directory(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("timestamp_utc,city\n")
    with pytest.raises(InputError, match="no finished CSV folder"):
        csv_files.read_csv(spark, str(tmp_path), dataset_schema("air"))


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path, as_if_large):
    lines_by_file = {
        "a.csv": [f"a{n}" for n in range(40)],
        "b.csv": [f"b{n}" for n in range(300)],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 400)
    try:
        numbered_rows = (
            csv_files.read_numbered_lines(spark, str(tmp_path))
            .sort("line_id")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [(name, line) for name, lines in lines_by_file.items() for line in lines]
    assert [(row.file_name, row.line_text) for row in numbered_rows] == expected


def test_read_table_reports_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(InputError, match="no Parquet table at .*locations"):
        read_table(spark, str(tmp_path), "locations")
    spark.range(1).toDF("location_id").write.parquet(
        str(tmp_path / "locations.parquet")
    )
    with pytest.raises(
        InputError, match="lacks the column.* city, latitude, longitude"
    ):
        read_table(spark, str(tmp_path), "locations")


class TestSnapshotTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = SnapshotTable.like(
            spark.range(0), str(tmp_path), PartitionLayout("floor(id / 10)")
        )
        assert not table.exists() and table.read().isEmpty()
        table.append(spark.range(-5, 25))
        return table

    @staticmethod
    def ids(df) -> list[int]:
        return sorted(row.id for row in df.collect())

    def test_replace_rewrites_only_affected_partitions(self, spark, table):
        original_df = table.read()
        unchanged_files = set(table.read({-1, 0, 2}).inputFiles())

        table.replace({1}, spark.range(12, 14))

        assert self.ids(table.read()) == [*range(-5, 10), 12, 13, *range(20, 25)]
        assert unchanged_files < set(table.read().inputFiles())
        assert self.ids(original_df) == list(range(-5, 25))
        assert [path.rpartition("/")[2] for path in table.retired_paths()] == ["part=1"]

    def test_upsert_rewrites_one_file_and_is_idempotent(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(snapshots, "ROWS_PER_FILE", 10)
        df = spark.range(100).withColumn("value", lit(None).cast("int"))
        table = SnapshotTable.like(df, str(tmp_path), PartitionLayout(sort_by=("id",)))
        table.append(df)
        files_before = set(tmp_path.rglob("*.parquet"))
        updates_df = df.filter("id IN (5, 55)").withColumn(
            "value", expr("if(id = 55, 1, NULL)")
        )

        assert [table.upsert(updates_df, ["id"]) for _ in range(2)] == [1, 0]

        new_files = set(tmp_path.rglob("*.parquet")) - files_before
        assert spark.read.parquet(*map(str, new_files)).count() == 10
        expected = [(n, 1 if n == 55 else None) for n in range(100)]
        assert_same_rows(table.read(), expected)
        table.expire()
        assert len(list(tmp_path.rglob("*.parquet"))) == 10
        table.compact()
        assert_same_rows(table.read(), expected)

    def test_expire_deletes_only_files_written_by_same_run(self, spark, table):
        reopened_table = SnapshotTable(spark, table.path, table.schema, table.layout)
        reopened_table.replace({1}, spark.range(12, 14))
        reopened_table.expire()
        assert len(table.retired_paths()) == 1

        table.expire()
        assert table.retired_paths() == []
        assert self.ids(table.read({1})) == [12, 13]

    def test_failed_write_leaves_table_unchanged(self, spark, table):
        failing_df = spark.range(30).filter(
            assert_true(col("id") < 29, "simulated stop").isNull()
        )
        with pytest.raises(Exception, match="simulated stop"):
            table.replace({0, 1, 2}, failing_df)
        assert self.ids(table.read()) == list(range(-5, 25))

    def test_batch_append_is_idempotent_even_after_compaction(self, spark, table):
        for batch_id in (0, 0, 1, 0, 2):
            table.append(spark.range(25 + batch_id, 26 + batch_id), batch_id)
        table.compact()
        table.append(spark.range(1), batch_id=2)
        assert self.ids(table.read()) == list(range(-5, 28))
        assert len(table.read({2}).inputFiles()) == 1

    def test_rejects_mismatched_partition_layout(self, spark, table):
        with pytest.raises(InputError, match="is partitioned by"):
            SnapshotTable.like(spark.range(0), table.path, PartitionLayout("id")).read()
