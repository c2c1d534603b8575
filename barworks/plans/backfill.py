"""The history backfill: the full archive into bronze, then the silver days it covers, then gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.plans.archive import DROP_INCOMPLETE_ROWS_SQL, FULL_BACKFILL_SQL, check_archive_columns, clean_archive, replace_bronze_range
from barworks.plans.gold import gold_sql, rebuild_gold
from barworks.plans.silver import recompute_days, rollup_sql, upsert_sql
from barworks.sources.layers import Layers, month_of
from barworks.staging import stage


def backfill_history(layers: Layers, lines: DataFrame) -> None:
    """Load every complete archive bar and recompute each symbol-day that has one, already summarised days included.

    Other silver rows stay as they are.  Running it again on the same archive changes nothing.
    """
    check_archive_columns(lines)
    batch = stage(clean_archive(lines, None).drop("seq"), "history")
    replace_bronze_range(layers, batch)
    days = batch.where(F.col("Timestamp").isNotNull()).select("symbol", F.to_date("Timestamp").alias("_day")).distinct()
    months = sorted(r["m"] for r in days.select(month_of(F.col("_day")).alias("m")).distinct().collect())
    recompute_days(layers, days, months)
    rebuild_gold(layers)


# Reference SQL (DuckDB, tables as views under their names) -----------------

HISTORY_BACKFILL_SQL = gold_sql(
    upsert_sql(
        rollup_sql(
            f'SELECT * FROM ({FULL_BACKFILL_SQL}) WHERE (symbol, CAST("Timestamp" AS DATE)) IN '
            f'(SELECT (symbol, CAST("Timestamp" AS DATE)) FROM ({DROP_INCOMPLETE_ROWS_SQL}))'
        )
    )
)
