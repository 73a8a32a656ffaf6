"""Tests for upsert conflict resolution and the shuffle count of large upserts."""

import pytest
from pyspark.sql import DataFrameWriter

from airshed.operators import joins
from airshed.sources.snapshots import PartitionLayout, UpsertPrecedence, SnapshotTable
from tests.compare import assert_same_rows


@pytest.mark.parametrize("is_large", [False, True])
def test_upsert_keeps_highest_version_and_existing_row_on_ties(
    spark, request, tmp_path, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    existing_df = spark.range(0, 20, 5).selectExpr(
        "id", "1L AS version", "-1L AS n", "'old' AS state"
    )
    table = SnapshotTable.like(
        existing_df, str(tmp_path), PartitionLayout("floor(id / 10)")
    )
    table.append(existing_df)
    rows = [(0, 0, 7), (10, 1, 7), (11, 0, 7), *[(5, 2, n) for n in range(30)]]
    updates_df = spark.createDataFrame(
        [(*row, "new") for row in rows], existing_df.schema
    )
    precedence = UpsertPrecedence("version", ("n",), on_update={"state": "revised"})

    assert [table.upsert(updates_df, ["id"], precedence) for _ in range(2)] == [1, 0]

    unchanged_rows = [(key, 1, -1, "old") for key in (0, 10, 15)]
    assert_same_rows(
        table.read(), [*unchanged_rows, (5, 2, 29, "revised"), (11, 0, 7, "new")]
    )


def test_large_upsert_uses_single_shuffle(spark, tmp_path, monkeypatch, capsys):
    existing_df = spark.range(100).selectExpr("id", "0 AS value")
    table = SnapshotTable.like(
        existing_df, str(tmp_path), PartitionLayout("floor(id / 50)")
    )
    table.append(existing_df)
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    table.upsert(spark.range(70, 120, 2).selectExpr("id", "1 AS value"), ["id"])

    assert capsys.readouterr().out.count("Exchange ") == 1
    expected = dict.fromkeys(range(100), 0) | dict.fromkeys(range(70, 120, 2), 1)
    assert_same_rows(table.read(), list(expected.items()))
