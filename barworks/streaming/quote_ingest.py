"""Stream landed quote payloads into a landing table of bars.

The payload folder is read as a file stream; each micro-batch is decoded
and shaped into bars with the same expressions as the batch job, and written
by the Parquet file sink.  The sink records every committed batch in its own
log next to the data and the checkpoint records the files already read, so a
restart at any point neither loses nor repeats a batch.  Readers of the
landing table see only committed files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barworks.sources.quotes import decode_quotes, quote_bars

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("poller", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def start_quote_ingest(
    spark: SparkSession,
    payload_dir: str,
    landing_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream from landed payload files to the bar landing table.

    ``available_now`` processes what has landed and stops (a scheduled
    catch-up run); otherwise the query polls every ``processing_time``.
    """
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    payloads = reader.parquet(payload_dir)
    bars = quote_bars(decode_quotes(payloads), keep=("batch_id",))
    writer = (
        bars.writeStream.format("parquet")
        .option("path", landing_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
