"""Tables written once to the shared checkpoint folder, so that later steps neither repeat the work nor depend on lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barworks.config import new_scratch_dir


def staged(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir``, with the writer's ``options``, and read back."""
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
