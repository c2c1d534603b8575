"""The daily run, end to end, as plain sequential Spark jobs.

Order: create missing layers; load the archive, then live quotes; gate on
NULL closes; keep an audit of gold's newest days as they were before this
run; refresh silver; rebuild gold; prune bronze.  A failed gate stops the
run: bronze keeps both loads, silver and gold stay as they were and nothing
is pruned.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.operators.quality import check_closes
from barworks.operators.reports import latest_days, latest_row
from barworks.plans.archive import DEFAULT_TAIL, load_archive
from barworks.plans.gold import rebuild_gold
from barworks.plans.quality import prune_bronze
from barworks.plans.quotes import load_quotes
from barworks.plans.silver import refresh_silver
from barworks.plans.steps import run_steps
from barworks.sources.layers import LOAD_ID, PERIOD, Layers, in_months
from barworks.sources.quotes import decode_quotes, quote_bars
from barworks.staging import stage

log = logging.getLogger(__name__)

STEP_COLUMNS = ("step", "attempts", "bronze_rows", "quarantine_rows", "silver_rows", "gold_rows")
RUN_SUMMARY = "null_close bigint, passed boolean, bronze_rows bigint, silver_rows bigint, gold_rows bigint"


def _load(layers: Layers, archive_lines: DataFrame, payloads: DataFrame, n: int | None) -> None:
    layers.ensure()
    load_archive(layers, archive_lines, n)
    load_quotes(layers, payloads)


def note_latest_days(layers: Layers, as_of: dt.datetime, audit_rows: int) -> None:
    """Append gold's newest days, as they are before this run changes them, to the ``audit`` table."""
    audit = latest_days(layers.read("gold"), audit_rows).withColumn(
        "run_as_of", F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    )
    audit.write.mode("append").parquet(f"{layers.root}/audit")
    log.info("audit of gold's %s newest days per symbol before the refresh: %s/audit", audit_rows, layers.root)


def _summarise(layers: Layers, as_of: dt.datetime, audit_rows: int) -> None:
    """Note gold's newest days, then bring silver and gold up to date."""
    note_latest_days(layers, as_of, audit_rows)
    refresh_silver(layers)
    rebuild_gold(layers)


def quarantine_null_close(layers: Layers, load_id: str | None = None) -> DataFrame:
    """Move bronze rows without a Close to the ``quarantine`` table beside the layers; return those rows.

    Only months that hold such rows are read.  With a ``load_id``, rows that a failed attempt at the same
    move left in quarantine are replaced.
    """
    months = layers.tables["bronze"].months(missing=True)
    bronze = layers.bronze_rows().where(in_months(months))
    moved = bronze.where(F.col("Close").isNull())
    if not months:
        return moved
    moved = stage(moved.withColumn(LOAD_ID, F.lit(load_id)), "quarantined")
    quarantine = layers.tables["quarantine"]
    if load_id is None:
        quarantine.change(moved)
    else:
        others = quarantine.read().where(in_months(months) & ~F.col(LOAD_ID).eqNullSafe(load_id))
        quarantine.change(others.unionByName(moved), months)
    layers.replace_bronze_months(bronze.where(F.col("Close").isNotNull()).drop(PERIOD), months)
    return moved


def run_daily_in_steps(
    layers: Layers,
    archive_lines: DataFrame,
    payloads: DataFrame,
    as_of: dt.datetime,
    n: int | None = DEFAULT_TAIL,
    audit_rows: int = 5,
    retention_days: int = 30,
    around: Callable[[str, Callable[[], None]], Callable[[], None]] = lambda name, step: step,
) -> DataFrame:
    """The daily run with quarantine, each failed step tried once more; one row per step.

    A run that ended with an error goes on where it stopped when called again with the same ``as_of``.
    Columns: ``pos``, ``step``, ``attempts``, and the row counts of bronze, quarantine, silver and gold after the step.
    ``around`` may wrap a step, for example to time it.
    """
    run = f"daily-{as_of:%Y-%m-%dT%H-%M-%S}"

    def load_live() -> None:
        layers.put_load(stage(quote_bars(decode_quotes(payloads)), "live-bars"), run)

    steps = {
        "ensure_layers": layers.ensure,
        "archive_load": lambda: load_archive(layers, archive_lines, n),
        "live_quote_load": load_live,
        "quarantine": lambda: quarantine_null_close(layers, run),
        "null_price_gate": lambda: check_closes(layers.missing_closes()),
        "latest_days_audit": lambda: note_latest_days(layers, as_of, audit_rows),
        "silver_refresh": lambda: refresh_silver(layers),
        "gold_rebuild": lambda: rebuild_gold(layers),
        "retention_prune": lambda: prune_bronze(layers, as_of, retention_days),
    }

    def sizes() -> dict:
        return {f"{t}_rows": layers.tables[t].read().count() for t in ("bronze", "quarantine", "silver", "gold")}

    finished = run_steps(layers, run, [(name, around(name, step)) for name, step in steps.items()], report=sizes)
    rows = [(pos, *[row[c] for c in STEP_COLUMNS]) for pos, row in enumerate(finished, 1)]
    return layers.spark.createDataFrame(rows, "pos int, step string, attempts int, bronze_rows long, quarantine_rows long, silver_rows long, gold_rows long")


def run_daily_with_quarantine(
    layers: Layers,
    archive_lines: DataFrame,
    payloads: DataFrame,
    as_of: dt.datetime,
    n: int | None = DEFAULT_TAIL,
    audit_rows: int = 5,
    retention_days: int = 30,
) -> DataFrame:
    """The daily run with bars that lack a Close moved aside after the loads, so that the gate passes.

    Returns what became of each symbol's bars (``quarantined``, ``expired``,
    ``bronze_rows``), its ``silver_days`` and its newest gold row.
    """
    _load(layers, archive_lines, payloads, n)

    def per_symbol(rows: DataFrame, name: str) -> DataFrame:
        return stage(rows.groupBy("symbol").agg(F.count(F.lit(1)).alias(name)), name)

    moved = per_symbol(quarantine_null_close(layers), "quarantined")
    check_closes(layers.missing_closes())
    before = per_symbol(layers.read("bronze"), "before")
    _summarise(layers, as_of, audit_rows)
    prune_bronze(layers, as_of, retention_days)
    parts = [moved, before, per_symbol(layers.read("bronze"), "bronze_rows"), per_symbol(layers.read("silver"), "silver_days")]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.join(part, "symbol", "full")
    whole = whole.na.fill(0).join(latest_row(layers.read("gold")), "symbol", "left")
    return whole.select(
        "symbol",
        "quarantined",
        (F.col("before") - F.col("bronze_rows")).alias("expired"),
        "bronze_rows",
        "silver_days",
        "trade_date",
        F.col("avg_price").alias("price"),
        F.col("rolling_7d_avg").alias("moving_avg"),
        F.col("daily_volatility_pct").alias("volatility"),
    )


def run_daily(
    layers: Layers,
    archive_lines: DataFrame,
    payloads: DataFrame,
    as_of: dt.datetime,
    n: int | None = DEFAULT_TAIL,
    audit_rows: int = 5,
    retention_days: int = 30,
    enforce_gate: bool = False,
) -> DataFrame:
    """Run the daily job once and return a one-row summary of the gate and the layer sizes.

    With ``enforce_gate`` a failed gate raises :class:`QualityGateError`
    (after bronze holds both loads); otherwise the summary reports it.
    The audit rows (each symbol's newest gold days before the refresh) are
    appended to the ``audit`` table beside the layers, stamped with ``as_of``.
    """
    spark = layers.spark
    _load(layers, archive_lines, payloads, n)
    null_close = layers.missing_closes()
    passed = null_close == 0
    if enforce_gate:
        check_closes(null_close)
    if passed:
        _summarise(layers, as_of, audit_rows)
        prune_bronze(layers, as_of, retention_days)
    else:
        log.warning("quality gate failed: %s bronze rows have a NULL Close; run stopped", null_close)
    sizes = {layer: layers.read(layer).count() for layer in ("bronze", "silver", "gold")}
    return spark.createDataFrame(
        [(null_close, passed, sizes["bronze"], sizes["silver"], sizes["gold"])], RUN_SUMMARY
    )
