"""Tests for intermediate table storage, output locations and overwrite protection."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from airshed.filesystem import SharedPath
from airshed.queries.exchange import export_observations_csv
from airshed.schema import InputError
from airshed.workspace import (
    Sized,
    brief_scratch,
    materialize,
    measure_size,
    run_concurrently,
    get_shared_root,
    overwrite_table,
)


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Create a stub SparkSession with only the attributes that `get_shared_root` uses."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_shared_directory():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_stub_session("yarn", {}))


def test_local_session_reuses_one_temporary_directory():
    local_session = make_stub_session("local[2]", {})
    assert Path(get_shared_root(local_session)).is_dir()
    assert get_shared_root(local_session) == get_shared_root(local_session)


def test_materialize_writes_to_shared_root_and_reports_size(spark):
    df = spark.range(10).selectExpr(
        "repeat('x', 1000) AS text", "sequence(1, 100) AS numbers"
    )
    materialized = materialize(df)
    root = get_shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialized.rows.inputFiles())
    assert materialized.n_rows == 10
    assert materialized.n_bytes == measure_size(df).n_bytes > 10 * (1000 + 800)


def test_overwrite_table_replaces_previous_output(spark, tmp_path):
    overwrite_table(spark.range(10), f"{tmp_path}/table")
    assert overwrite_table(spark.range(3), f"{tmp_path}/table").rows.count() == 3


@pytest.mark.parametrize("name", ["csv/notes.txt", "report.json"])
def test_job_does_not_overwrite_unrelated_files(spark, awkward_dir, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("precious")
    with pytest.raises(InputError, match="not the output of an earlier run"):
        export_observations_csv(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / name).read_text() == "precious"


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, {"count": spark.range(3).count, "broken": lambda: 1 / 0}
        )


def test_scoped_scratch_tables_are_deleted_on_context_exit(spark):
    def exists(table: Sized) -> bool:
        return SharedPath(spark, table.rows.inputFiles()[0]).exists()

    outer_table = materialize(spark.range(1))
    with brief_scratch(spark):
        scoped_table = run_concurrently(
            spark, {0: lambda: materialize(spark.range(1))}
        )[0]
        assert exists(scoped_table)
    assert exists(outer_table) and not exists(scoped_table)


@pytest.mark.parametrize(
    "nesting",
    ["array({0}, NULL)", "struct({0})", "map(1, {0})", "array(struct(array({0})))"],
)
def test_size_estimate_includes_nested_values(spark, nesting):
    nested_expr = nesting.format("repeat('x', 5000)")
    df = spark.range(20).selectExpr(f"if(id < 10, {nested_expr}, NULL) AS `a.b`")
    assert 50_000 < materialize(df).n_bytes == measure_size(df).n_bytes < 55_000
