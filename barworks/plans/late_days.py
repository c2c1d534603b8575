"""Late bars for days whose bars are no longer kept.

A day's summary can't be recomputed once retention has deleted its bars, but it can be added to, if the
sums that it was made of are stored: one row per symbol, day and load.  They are as small as silver.  A load that is
repeated replaces its own row, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.operators.rollup import day_sums, summary_of_sums
from barworks.plans.quotes import QUOTE_BARS_SQL
from barworks.plans.silver import rollup_sql
from barworks.schemas import BAR_COLUMNS, DAY_SUMS_SCHEMA, SILVER_KEY
from barworks.sources.layers import SILVER_PERIOD, Layers
from barworks.sources.tables import in_months, month_of
from barworks.staging import stage

HISTORY = "history"


def _sums(bars: DataFrame, load_id: str) -> DataFrame:
    rows = day_sums(bars).withColumn("load_id", F.lit(load_id)).withColumn(SILVER_PERIOD, month_of(F.col("trade_date")))
    return rows.select(*DAY_SUMS_SCHEMA.names, SILVER_PERIOD)


def summarise_history(layers: Layers) -> None:
    """Make silver the summary of all of bronze and keep the day sums behind it."""
    layers.tables["day_sums"].change(_sums(layers.read("bronze"), HISTORY), None)
    layers.overwrite("silver", summary_of_sums(layers.tables["day_sums"].read()))


def add_late_bars(layers: Layers, bars: DataFrame, load_id: str) -> None:
    """Put bars into bronze and correct the summaries of their days, however old.

    Only the sums of the touched months are read, no older bars.  Silver rows without stored
    sums (made before :func:`summarise_history` ran) stay as they are.  A load that is repeated, after a
    failure at any point or by mistake, gives the same result as once.
    """
    sums = layers.tables["day_sums"]
    bars = stage(bars.select(*BAR_COLUMNS), "late-bars")
    layers.put_load(bars, load_id)
    new = _sums(bars, load_id)
    months = {r[0] for r in new.select(SILVER_PERIOD).distinct().collect()}
    if not months:
        return
    before = sums.read().where(in_months(SILVER_PERIOD, months))
    unknown = layers.read("silver").where(month_of(F.col("trade_date")).isin(sorted(months))).join(before, list(SILVER_KEY), "left_anti")
    new = stage(new.join(unknown, list(SILVER_KEY), "left_anti"), "late-sums")
    sums.upsert(new, [*SILVER_KEY, "load_id"], months)
    touched = sums.read().where(in_months(SILVER_PERIOD, months)).join(new, list(SILVER_KEY), "left_semi")
    layers.upsert("silver", summary_of_sums(touched), months)


# Reference SQL (DuckDB, tables as views under their names) -----------------

LATE_DAYS_SQL = rollup_sql(f"SELECT * FROM bronze_bars UNION ALL {QUOTE_BARS_SQL}")
