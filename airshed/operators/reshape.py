"""Wide-to-long reshaping, so that one grouped aggregation handles any number of columns."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.functions.literals import item_at


def to_long_format(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric `columns` into rows of `id_columns`, `column` and `value`; NaN becomes null.

    `column` is an index into `columns`, which is cheaper to group by than a name.
    """
    values_sql = ", ".join(f"nanvl(double(`{name}`), NULL)" for name in columns)
    return rows.select(
        *id_columns, posexplode(expr(f"array({values_sql})")).alias("column", "value")
    )


def with_column_names(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the `column` index of an aggregated long-format table with its `column_name`."""
    named = rows.withColumn("column", item_at(columns, "column"))
    return named.withColumnRenamed("column", "column_name")


def with_computed_once(rows: DataFrame, name: str, costly: Column) -> DataFrame:
    """Add a column through a generator, so that later filters cannot inline and re-evaluate it."""
    return rows.withColumn(name, explode(array(costly)))


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row, which aggregates ignore, so unpivoted empty input keeps its groups."""
    return rows.unionByName(
        rows.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from small local data, such as fitted parameters.

    The data is converted through Arrow, so reading it needs no Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
