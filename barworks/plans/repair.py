"""Repair jobs for bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.operators.rollup import daily_rollup
from barworks.plans.quotes import QUOTE_BARS_SQL
from barworks.plans.silver import TOUCHED_DAYS_REFRESH_SQL, rollup_sql
from barworks.schemas import BAR_COLUMNS, SILVER_COLUMNS
from barworks.sources.layers import LOAD_ID, PERIOD, SILVER_PERIOD, Layers, in_months, month_of
from barworks.staging import stage


def drop_repeated_bars(layers: Layers) -> None:
    """Keep one of each set of bronze rows that are equal in every bar column (NULL equals NULL).

    Only months that hold surplus copies are rewritten, so a second run changes nothing.
    """
    bronze = layers.bronze_rows()
    surplus = bronze.groupBy(*BAR_COLUMNS, PERIOD).agg(F.count("*").alias("copies")).where("copies > 1")
    months = [r[PERIOD] for r in surplus.select(PERIOD).distinct().collect()]
    layers.replace_bronze_months(bronze.where(in_months(months)).dropDuplicates(BAR_COLUMNS).select(*BAR_COLUMNS, LOAD_ID), months)


def misspelled(symbols: DataFrame, known: DataFrame) -> DataFrame:
    """Which of ``symbols`` are a known one in other case or with blanks around it: ``symbol`` and the ``right`` name.

    A name that fits no known symbol, or several, is left out; known symbols never are misspelled.
    """
    same = F.lower(F.trim("symbol"))
    names = known.select("symbol").distinct()
    right = names.groupBy(same.alias("same")).agg(F.first("symbol").alias("right"), F.count("*").alias("fits")).where("fits = 1")
    unknown = symbols.select("symbol").distinct().join(names, "symbol", "left_anti")
    return unknown.withColumn("same", same).join(right, "same").select("symbol", "right")


def repair_symbols(layers: Layers, known: DataFrame) -> None:
    """Move bars stored under a misspelled symbol to the right one, in bronze and in silver.

    Silver days of the wrong name that had such bars leave; the days that receive them are summarised
    anew from bronze.  Only months with such bars are rewritten.  Repeated bars are kept.  Running
    it again changes nothing, also after a failure between the two tables.
    """
    bronze = layers.bronze_rows()
    names = stage(misspelled(bronze.select("symbol").union(layers.read("silver").select("symbol")), known), "misspelled")
    wrong = bronze.join(names, "symbol")
    months = {r[0] for r in wrong.select(PERIOD).distinct().collect()}
    day = F.to_date("Timestamp").alias("trade_date")
    moved = stage(wrong.where("Timestamp is not null").select("symbol", "right", day).distinct(), "moved-days")
    # silver first: if the job stops in between, bronze still shows what is to be moved
    days = {m for m in months if m is not None}
    renamed = bronze.join(names, "symbol", "left").withColumn("symbol", F.coalesce("right", "symbol")).drop("right")
    if days:
        receiving = moved.select(F.col("right").alias("symbol"), "trade_date").distinct()
        relevant = renamed.where(in_months(days)).withColumn("trade_date", F.to_date("Timestamp")).join(receiving, ["symbol", "trade_date"], "left_semi")
        new = stage(daily_rollup(relevant.drop("trade_date")), "received-days")
        leaving = moved.select("symbol", "trade_date").union(receiving)
        silver = layers.tables["silver"].read().where(F.col(SILVER_PERIOD).isin(sorted(days)))
        staying = silver.select(*SILVER_COLUMNS).join(leaving, ["symbol", "trade_date"], "left_anti").select(*SILVER_COLUMNS)
        layers.change("silver", staying.unionByName(new).withColumn(SILVER_PERIOD, month_of(F.col("trade_date"))), days)
    layers.replace_bronze_months(renamed.where(in_months(months)).select(*BAR_COLUMNS, LOAD_ID), months)


# Reference SQL (DuckDB, tables as views under their names) -----------------


def _symbol_repair_sql() -> str:
    every = f"SELECT * FROM bronze_bars UNION ALL {QUOTE_BARS_SQL}"
    repaired = 'SELECT coalesce("right", symbol) AS symbol, * EXCLUDE (symbol, "right") FROM every LEFT JOIN names USING (symbol)'
    return (
        f"WITH every AS ({every}), known AS (SELECT DISTINCT symbol FROM bronze_bars), "
        "single AS (SELECT lower(trim(symbol, ' ')) AS same, any_value(symbol) AS \"right\" FROM known GROUP BY 1 HAVING count(*) = 1), "
        'names AS (SELECT DISTINCT e.symbol, "right" FROM every e JOIN single ON lower(trim(e.symbol, \' \')) = same WHERE e.symbol NOT IN (FROM known)), '
        'moved AS (SELECT DISTINCT symbol, "right", CAST("Timestamp" AS DATE) AS d FROM every JOIN names USING (symbol) WHERE "Timestamp" IS NOT NULL), '
        f"silver AS ({TOUCHED_DAYS_REFRESH_SQL}), rolled AS ({rollup_sql(repaired)}) "
        'SELECT * FROM silver WHERE (symbol, trade_date) NOT IN (SELECT (symbol, d) FROM moved UNION ALL SELECT ("right", d) FROM moved) '
        'UNION ALL SELECT * FROM rolled WHERE (symbol, trade_date) IN (SELECT ("right", d) FROM moved)'
    )


SYMBOL_REPAIR_SQL = _symbol_repair_sql()
