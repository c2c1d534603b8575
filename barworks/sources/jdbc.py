"""Copy layers to and from an external SQL database over JDBC.

Writes use ``batchsize`` inserts from every partition in parallel; reads
split the table on a numeric or date column into ``num_partitions`` ranges
and keep timestamps zone-less (``preferTimestampNTZ``), so bar times do not
move with the session time zone.  The JDBC driver of the database must be on
the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.sources.layers import Layers


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "overwrite", batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table``; ``overwrite`` truncates and reloads it, ``append`` adds rows."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower_bound: str | None = None,
               upper_bound: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read ``table``, split on ``partition_column`` between the bounds when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("preferTimestampNTZ", True)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def export_layers(layers: Layers, url: str, prefix: str = "", properties: dict[str, str] | None = None) -> None:
    """Write bronze, silver and gold to tables named ``<prefix>bronze`` and so on."""
    for layer in ("bronze", "silver", "gold"):
        write_table(layers.read(layer), url, f"{prefix}{layer}", properties)
