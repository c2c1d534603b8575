"""Queries over the sample tables against their reference SQL, run by DuckDB on the same files."""

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from barworks.plans import archive, audit, gold, quality, quotes, rosters, silver, ticks

TABLES = ("archive_bars", "bronze_bars", "daily_summary", "quote_payloads", "roster_payloads")

CASES = {
    "archive_scan": (archive.archive_scan, archive.ARCHIVE_SCAN_SQL),
    "epoch_to_timestamp": (archive.epoch_to_timestamp, archive.EPOCH_TO_TIMESTAMP_SQL),
    "forward_fill": (archive.filled_bars, archive.FORWARD_FILL_SQL),
    "drop_incomplete_rows": (archive.complete_bars, archive.DROP_INCOMPLETE_ROWS_SQL),
    "tail_rows": (archive.tail_bars, archive.TAIL_ROWS_SQL),
    "archive_clean_batch": (archive.archive_clean_batch, archive.TAIL_ROWS_SQL),
    "batch_bounds": (archive.archive_batch_bounds, archive.BATCH_BOUNDS_SQL),
    "replace_range": (archive.archive_over_bronze, archive.REPLACE_RANGE_SQL),
    "hybrid_union": (archive.archive_and_live_bars, archive.HYBRID_UNION_SQL),
    "daily_rollup": (silver.bronze_daily_rollup, silver.DAILY_ROLLUP_SQL),
    "high_water_mark": (silver.silver_marks, silver.HIGH_WATER_MARK_SQL),
    "new_days_filter": (silver.bars_after_marks, silver.NEW_DAYS_FILTER_SQL),
    "new_days_rollup": (silver.rollup_after_marks, silver.NEW_DAYS_ROLLUP_SQL),
    "silver_refresh": (silver.silver_after_refresh, silver.SILVER_REFRESH_SQL),
    "upsert_by_key": (silver.silver_after_full_merge, silver.UPSERT_BY_KEY_SQL),
    "touched_days_refresh": (silver.silver_after_touched_days, silver.TOUCHED_DAYS_REFRESH_SQL),
    "gold": (gold.gold_from_silver, gold.GOLD_REBUILD_SQL),
    "rolling_7_avg": (gold.rolling_average, gold.ROLLING_7_AVG_SQL),
    "daily_volatility": (gold.volatility, gold.DAILY_VOLATILITY_SQL),
    "gold_history": (gold.history, gold.GOLD_HISTORY_SQL),
    "latest_days": (gold.latest_days, gold.LATEST_DAYS_AUDIT_SQL),
    "price_series": (gold.price_series, gold.PRICE_SERIES_SQL),
    "trend_series": (gold.trend_series, gold.TREND_SERIES_SQL),
    "volatility_series": (gold.volatility_series, gold.VOLATILITY_SERIES_SQL),
    "oldest_snapshot": (gold.oldest_snapshot, gold.OLDEST_SNAPSHOT_SQL),
    "latest_row": (gold.latest_row, gold.LATEST_ROW_SQL),
    "latest_vs_previous": (gold.latest_vs_previous, gold.LATEST_VS_PREVIOUS_SQL),
    "kpi_summary": (gold.kpi_summary, gold.KPI_SUMMARY_SQL),
    "kpi_labels": (gold.kpi_labels, gold.KPI_LABELS_SQL),
    "snapshot_labels": (gold.snapshot_labels, gold.SNAPSHOT_LABELS_SQL),
    "layer_scan": (gold.silver_projection, gold.LAYER_SCAN_SQL),
    "bars_to_gold": (gold.gold_from_bars, gold.BARS_TO_GOLD_SQL),
    "quote_decode": (quotes.landed_quotes, quotes.QUOTE_DECODE_SQL),
    "quote_bars": (quotes.landed_quote_bars, quotes.QUOTE_BARS_SQL),
    "quote_rejects": (quotes.landed_quote_rejects, quotes.QUOTE_REJECTS_SQL),
    "roster_decode": (rosters.rosters, rosters.ROSTER_DECODE_SQL),
    "roster_fallback": (rosters.rosters_with_fallback, rosters.ROSTER_FALLBACK_SQL),
    "roster_fanout": (rosters.crew_messages, rosters.ROSTER_FANOUT_SQL),
    "null_price_gate": (quality.gate_report, quality.NULL_PRICE_GATE_SQL),
    "bronze_quality_counts": (quality.quality_counts, quality.BRONZE_QUALITY_COUNTS_SQL),
    "row_counts": (quality.row_counts, quality.ROW_COUNTS_SQL),
    "silver_gaps": (audit.silver_gaps, audit.SILVER_GAPS_SQL),
    "silver_drift": (audit.silver_drift, audit.SILVER_DRIFT_SQL),
    "quote_landing_lag": (audit.quote_landing_lag, audit.QUOTE_LANDING_LAG_SQL),
    "live_vs_archive": (audit.live_vs_archive, audit.LIVE_VS_ARCHIVE_SQL),
    "bad_tick_report": (ticks.bad_tick_report, ticks.BAD_TICK_REPORT_SQL),
    "retention_prune": (
        lambda spark, d: quality.bronze_after_retention(spark, d, dt.datetime(2024, 6, 15)),
        quality.RETENTION_PRUNE_SQL,
    ),
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    query, sql = CASES[name]
    df = query(spark, folder)
    got = ordered([tuple(norm(x) for x in r) for r in df.collect()])
    result = con.execute(sql)
    assert [d[0] for d in result.description] == df.columns
    want = ordered([tuple(norm(x) for x in r) for r in result.fetchall()])
    assert len(got) == len(want)
    assert got == want
