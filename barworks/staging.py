"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from barworks.config import new_scratch_dir

#: Rows that one task gets to sort or group.
TASK_ROWS = 1 << 17


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` under the shared scratch folder and read it back.

    This cuts the lineage, computes the rows once for several readers, and lets the
    optimiser see the table's true size, so that it broadcasts small ones.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def deal(df: DataFrame, rows: int, *keys: str | Column) -> DataFrame:
    """Shuffle by ``keys`` into as many tasks as ``rows`` rows need, so that a task's memory does not grow with the table.

    Few rows are left to Spark's own choice.
    """
    tasks = 1 + rows // TASK_ROWS
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)
