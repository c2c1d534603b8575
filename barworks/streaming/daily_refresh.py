"""Keep silver and gold current as bars arrive in the landing table.

The landing table (written by the quote ingest stream) is read as a stream.
Each micro-batch goes through ``foreachBatch``: its bars are appended to
bronze under a load id made of the stream's persistent id and the batch id, every
symbol-day they touch is recomputed from bronze and upserted into silver,
and so are the gold rows that these days reach.  A batch replayed after a failure replaces the rows of its
load id; the recompute reads whole days, so it gives the
same rows again.  State lives in the tables, none in the stream.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barworks.plans.gold import rebuild_gold, refresh_gold
from barworks.plans.silver import refresh_touched_days
from barworks.schemas import BAR_COLUMNS, BAR_SCHEMA
from barworks.sources.layers import Layers

LANDED_BAR_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that a started stream keeps for as long as its checkpoint exists."""
    return json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]


def refresh_batch(layers: Layers, name: str | Callable[[], str], recompute_from: Callable[[], dt.date | None] | None = None):
    """The ``foreachBatch`` function: append, recompute touched days and the gold rows they reach.

    ``name`` must be unique to the stream; a function is asked for it when a batch runs.

    ``recompute_from`` is asked once per batch for the earliest day that may be
    recomputed; without it, that is the first day that retention left whole.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        earliest = recompute_from() if recompute_from else None
        refresh_touched_days(layers, batch.select(*BAR_COLUMNS), load_id=f"{name() if callable(name) else name}:{batch_id}", recompute_from=earliest)
        touched = batch.where(F.col("Timestamp").isNotNull()).select("symbol", F.to_date("Timestamp").alias("trade_date"))
        refresh_gold(layers, touched) if layers.tables["gold"].months() else rebuild_gold(layers)

    return process


def start_daily_refresh(
    spark: SparkSession,
    layers: Layers,
    landing_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str = "5 minutes",
    recompute_from: Callable[[], dt.date | None] | None = None,
) -> StreamingQuery:
    """Start the stream from the landing table into bronze, silver and gold."""
    layers.ensure()
    reader = spark.readStream.schema(LANDED_BAR_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    bars = reader.parquet(landing_dir)
    writer = bars.writeStream.foreachBatch(refresh_batch(layers, lambda: stream_id(spark, checkpoint_dir), recompute_from)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
