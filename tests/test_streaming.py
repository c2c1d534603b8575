"""The quote ingest stream survives restarts; the refresh stream equals the batch refresh."""

import datetime as dt
import pathlib
import urllib.parse

from barworks.config import new_scratch_dir
from barworks.sources.layers import Layers
from barworks.streaming.daily_refresh import start_daily_refresh
from barworks.streaming.quote_ingest import start_quote_ingest
from helpers import silver


def land(spark, folder, rows):
    spark.createDataFrame(rows, "received_at timestamp_ntz, batch_id bigint, poller string, payload string").coalesce(1).write.mode("append").parquet(folder)


def quote(symbol, price, day, batch):
    return (dt.datetime(2024, 1, day, 12), batch, "p", f'{{"{symbol}": {{"usd": {price}, "usd_24h_high": {price}, "usd_24h_low": {price}, "usd_24h_vol": 1}}}}')


def test_ingest_and_refresh_across_restarts(spark):
    payload_dir = new_scratch_dir(spark, "t-payloads")
    landing = new_scratch_dir(spark, "t-landing")
    ingest_ckpt = new_scratch_dir(spark, "t-ingest")
    refresh_ckpt = new_scratch_dir(spark, "t-refresh")
    layers = Layers(spark, new_scratch_dir(spark, "t-layers"))
    layers.ensure()
    layers.overwrite("silver", silver(spark, [("A", "2024-01-01", 1, 1, 50, 1)]))

    # a repeated delivery and a broken payload land in the first batch
    land(spark, payload_dir, [quote("A", 10, 1, 1), quote("A", 10, 1, 1), (dt.datetime(2024, 1, 1), 1, "p", "not json")])
    start_quote_ingest(spark, payload_dir, landing, ingest_ckpt).awaitTermination()
    start_daily_refresh(spark, layers, landing, refresh_ckpt).awaitTermination()
    # a restart with nothing new changes nothing
    start_quote_ingest(spark, payload_dir, landing, ingest_ckpt).awaitTermination()
    start_daily_refresh(spark, layers, landing, refresh_ckpt).awaitTermination()
    land(spark, payload_dir, [quote("A", 40, 1, 2), quote("B", 5, 2, 2)])
    start_quote_ingest(spark, payload_dir, landing, ingest_ckpt).awaitTermination()
    start_daily_refresh(spark, layers, landing, refresh_ckpt).awaitTermination()

    assert spark.read.parquet(landing).count() == 4
    got = {(r["symbol"], str(r["trade_date"])): r["avg_price"] for r in layers.read("silver").collect()}
    assert got == {("A", "2024-01-01"): 20.0, ("B", "2024-01-02"): 5.0}
    assert layers.read("gold").count() == 2


def test_refresh_replay_after_a_crash_between_append_and_upsert(spark):
    """A batch whose bars reached bronze before a crash is not appended again when it is replayed."""
    payload_dir = new_scratch_dir(spark, "t2-payloads")
    landing = new_scratch_dir(spark, "t2-landing")
    layers = Layers(spark, new_scratch_dir(spark, "t2-layers"))
    layers.ensure()
    land(spark, payload_dir, [quote("A", 10, 1, 1), quote("A", 30, 1, 1)])
    start_quote_ingest(spark, payload_dir, landing, new_scratch_dir(spark, "t2-ingest")).awaitTermination()
    # a crash after the append leaves the batch uncommitted, so the stream runs it again
    checkpoint = new_scratch_dir(spark, "t2-refresh")
    start_daily_refresh(spark, layers, landing, checkpoint).awaitTermination()
    folder = pathlib.Path(urllib.parse.urlparse(checkpoint).path)
    for commit in [*folder.glob("commits/0"), *folder.glob("commits/.0.crc")]:
        commit.unlink()
    start_daily_refresh(spark, layers, landing, checkpoint).awaitTermination()
    assert layers.read("bronze").count() == 2
    # another stream over the same landing table starts at batch 0 too, and its bars are its own
    start_daily_refresh(spark, layers, landing, new_scratch_dir(spark, "t2-other")).awaitTermination()
    assert layers.read("bronze").count() == 4
    got = {(r["symbol"], str(r["trade_date"])): r["avg_price"] for r in layers.read("silver").collect()}
    assert got == {("A", "2024-01-01"): 20.0}


def test_ingest_stopped_mid_stream_resumes_without_loss_or_repeats(spark):
    payload_dir = new_scratch_dir(spark, "t3-payloads")
    landing = new_scratch_dir(spark, "t3-landing")
    ckpt = new_scratch_dir(spark, "t3-ingest")
    for day in range(1, 7):
        land(spark, payload_dir, [quote("A", day, day, day), quote("B", day, day, day)])
    first = start_quote_ingest(spark, payload_dir, landing, ckpt, files_per_batch=1, available_now=False, processing_time="0 seconds")
    for _ in range(600):
        progress = first.lastProgress
        if (progress and progress.get("batchId", -1) >= 1) or not first.isActive:
            break
        first.awaitTermination(0.2)
    first.stop()
    assert first.exception() is None
    start_quote_ingest(spark, payload_dir, landing, ckpt, files_per_batch=2).awaitTermination()
    rows = spark.read.parquet(landing).groupBy("symbol").count().collect()
    assert {r["symbol"]: r["count"] for r in rows} == {"A": 6, "B": 6}
