"""Plan shape: pruned bronze scans, no Python UDFs, no unkeyed window over bar-level rows."""

import contextlib
import io

from pyspark.sql import functions as F

from barworks.operators.clean import fill_drop_tail
from barworks.plans import gold, quotes, rosters, silver
from barworks.plans.archive import clean_archive
from barworks.sources.archive import parse_bars
from barworks.sources.layers import PERIOD, Layers
from barworks.sources.quotes import decode_quotes
from barworks.streaming.spot_candles import candle_table, start_spot_candles
from helpers import bars


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_month_filter_reaches_the_bronze_scan(spark, scratch):
    layers = Layers(spark, scratch)
    layers.append_bronze(bars(spark, [("A", "2024-01-01 00:00:00", 1, 1, 1, 1, 1, 1), ("A", "2024-03-01 00:00:00", 1, 1, 1, 1, 1, 1)]))
    df = layers.bronze_with_period().where(F.col(PERIOD) >= F.lit("2024-02-01").cast("date"))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(bar_month" in text
    assert df.count() == 1


def test_silver_refresh_scan_is_pruned_by_month(spark, scratch):
    from barworks.operators.rollup import high_water_mark
    from helpers import silver as silver_rows

    layers = Layers(spark, scratch)
    layers.ensure()
    layers.overwrite("silver", silver_rows(spark, [("A", "2024-03-05", 1, 1, 1, 1)]))
    layers.append_bronze(bars(spark, [("A", "2024-01-01 00:00:00", 1, 1, 1, 1, 1, 1), ("A", "2024-03-07 00:00:00", 1, 1, 1, 1, 1, 1)]))
    marks = high_water_mark(layers.read("silver"), layers.read("bronze").select("symbol"))
    df = silver.unsummarised_bars(layers, marks)
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(bar_month" in text and "2024-03-01" in text and "2024-01-01" not in text
    assert [str(r["Timestamp"]) for r in df.collect()] == ["2024-03-07 00:00:00"]


def test_no_python_udfs_in_the_jobs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for df in (
        gold.kpi_labels(spark, folder),
        silver.silver_after_touched_days(spark, folder),
        quotes.landed_quote_rejects(spark, folder),
        rosters.crew_messages(spark, folder),
    ):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_fill_windows_are_keyed_by_symbol_and_bucket(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/archive_bars.parquet")
    text = plan_text(fill_drop_tail(parse_bars(lines), 100))
    assert "SinglePartition" not in text
    assert "hashpartitioning(symbol" in text and "_order_bucket" in text
    assert "ReadSchema" in text


def test_archive_text_is_parsed_once(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/archive_bars.parquet")
    assert parse_bars(lines).select("Volume")._jdf.queryExecution().optimizedPlan().toString().count("try_cast(") == 1
    assert "Volume" in plan_text(clean_archive(lines)) and "raise_error" not in plan_text(clean_archive(lines))


def test_a_payload_is_parsed_once_for_all_its_members(spark, data_root):
    payloads = spark.read.parquet(f"{data_root}/sf0.001/quote_payloads.parquet")
    plan = decode_quotes(payloads)._jdf.queryExecution().optimizedPlan().toString()
    # members as text, and members as figures
    assert plan.count("from_json(MapType") == 2


def test_a_single_landed_file_is_decoded_by_all_cores(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/sf0.001/quote_payloads.parquet").coalesce(1).write.parquet(f"{scratch}/landed")
    query = start_spot_candles(spark, f"{scratch}/landed", candle_table(spark, f"{scratch}/candles"), f"{scratch}/checkpoint")
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert plan.index("Generate") < plan.index("REPARTITION_BY_NUM") < plan.index("FileScan")
