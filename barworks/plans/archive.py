"""The archive job: raw minute-bar lines to a cleaned batch, loaded into bronze by range.

Order of steps, all per symbol and in file order (``seq``): parse, forward
fill, drop bars that still miss a value, keep the last ``n`` bars, then
replace each symbol's batch span in bronze.  The fill and the tail use the
bucketed two-pass forms, so a symbol holding a large share of the archive is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators.candles import hourly_candles
from barworks.operators.clean import batch_bounds, drop_incomplete_rows, fill_drop_tail
from barworks.operators.fill import DEFAULT_BUCKET_ROWS, forward_fill
from barworks.operators.merge import UnknownColumnsError, replace_range
from barworks.plans.inputs import read_input
from barworks.plans.quotes import QUOTE_BARS_SQL, landed_quote_bars
from barworks.schemas import BAR_COLUMNS, VALUE_COLUMNS
from barworks.sources.archive import LINE_COLUMNS, epoch_column, parse_bars
from barworks.sources.layers import LOAD_ID, Layers, in_months, month_of
from barworks.staging import stage

DEFAULT_TAIL = 100_000


def clean_archive(lines: DataFrame, n: int | None = DEFAULT_TAIL, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Parse, fill, drop incomplete bars and keep each symbol's last ``n`` (all when None).

    The three cleaning steps run fused (see :func:`fill_drop_tail`), so only
    the bars that survive the tail cut are shuffled.  They read the bars twice, so these
    are stored once parsed: parsing the text costs far more than reading typed bars.  A bar column that the archive
    does not have is NULL in every bar and does not make a bar incomplete.
    """
    present = [c for c in VALUE_COLUMNS if c in lines.columns]
    return fill_drop_tail(stage(parse_bars(lines), "parsed-bars"), n, columns=present, bucket_rows=bucket_rows)


def check_archive_columns(lines: DataFrame) -> None:
    """Fail, naming them, when archive columns have no bronze column of the same exact name."""
    unknown = [c for c in lines.columns if c not in LINE_COLUMNS and c not in BAR_COLUMNS]
    if unknown:
        raise UnknownColumnsError(f"archive columns not in bronze: {', '.join(unknown)}")


def touched_months(bounds: DataFrame) -> list:
    """Every calendar month overlapping any symbol's [min_ts, max_ts]; bounded by the calendar, not the data."""
    months = bounds.select(
        F.explode(F.sequence(month_of(F.col("min_ts")), month_of(F.col("max_ts")), F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).distinct()
    return sorted(r["m"] for r in months.collect())


def replace_bronze_range(layers: Layers, batch: DataFrame) -> None:
    """Replace each symbol's span of the batch in bronze, both ends inclusive, with the batch rows.

    Only the bronze months overlapping some span are read and rewritten, all in one step;
    other months are not scanned.  An empty batch changes nothing, and applying the same
    batch twice equals applying it once.  Batch rows without a time lie in no
    span, so nothing replaces them: they are added, as the pure
    :func:`~barworks.operators.merge.replace_range` keeps them, and a second
    application adds them again.
    """
    batch = stage(batch.select(*BAR_COLUMNS), "range-batch")
    months = touched_months(batch_bounds(batch))
    if batch.where(F.col("Timestamp").isNull()).limit(1).count():
        months.append(None)
    if not months:
        return
    old = layers.bronze_rows().where(in_months(months)).select(*BAR_COLUMNS, LOAD_ID)
    layers.replace_bronze_months(replace_range(old, batch.withColumn(LOAD_ID, F.lit(None).cast("string"))), months)


def load_archive(
    layers: Layers,
    lines: DataFrame,
    n: int | None = DEFAULT_TAIL,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> None:
    """Check, clean and load raw archive lines into bronze by range replacement.

    Columns must match bronze by exact name; an unknown one fails the job
    before anything is written.  Rerunning on the same archive changes nothing.
    """
    check_archive_columns(lines)
    replace_bronze_range(layers, clean_archive(lines, n, bucket_rows).drop("seq"))


# Jobs over the tables of a data folder ------------------------------------


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "archive_bars")


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars of every archive line, nothing filled or dropped."""
    return parse_bars(archive_lines(spark, data_dir))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq`` and the zone-less UTC time of every archive line."""
    return epoch_column(archive_lines(spark, data_dir))


def filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive bar with gaps filled from earlier lines of its symbol."""
    return forward_fill(archive_scan(spark, data_dir))


def complete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled bars that miss no value."""
    return drop_incomplete_rows(filled_bars(spark, data_dir))


def tail_bars(spark: SparkSession, data_dir: str, n: int = DEFAULT_TAIL) -> DataFrame:
    """Each symbol's last ``n`` complete bars by file position.

    Runs the fused form, which equals ``tail_rows`` over the filled, complete
    bars but computes the fill once and only for the kept buckets.
    """
    return fill_drop_tail(archive_scan(spark, data_dir), n)


def archive_clean_batch(spark: SparkSession, data_dir: str, n: int = DEFAULT_TAIL) -> DataFrame:
    """The batch an archive load writes into bronze."""
    return clean_archive(archive_lines(spark, data_dir), n)


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candlesticks of every complete archive bar."""
    lines = archive_lines(spark, data_dir)
    return hourly_candles(clean_archive(lines, None), rows=lines.count())


def archive_batch_bounds(spark: SparkSession, data_dir: str, n: int = DEFAULT_TAIL) -> DataFrame:
    """Earliest and latest bar time per symbol of the cleaned batch."""
    return batch_bounds(archive_clean_batch(spark, data_dir, n))


def archive_over_bronze(spark: SparkSession, data_dir: str, n: int | None = DEFAULT_TAIL) -> DataFrame:
    """Bronze as the archive load leaves it, without writing bronze: the range replacement itself.

    The batch is staged once, since both its bounds and the union read it.
    """
    bronze = read_input(spark, data_dir, "bronze_bars")
    batch = stage(clean_archive(archive_lines(spark, data_dir), n).drop("seq"), "archive-batch")
    return replace_range(bronze, batch)


# Reference SQL (DuckDB, tables as views under their names) -----------------

_BAR_TEXT = ("Open", "High", "Low", "Close", "Volume", "Weighted_Price")


_WS = "' ' || chr(9) || chr(13) || chr(10)"


def _cell(c: str) -> str:
    t = f'trim("{c}", {_WS})'
    return f"CASE WHEN {t} = '' OR lower({t}) = 'nan' THEN NULL ELSE {t} END"


def _typed(c: str) -> str:
    width = "28,8" if c == "Volume" else "20,8"
    return f"CAST({_cell(c)} AS DECIMAL({width})) AS \"{c}\""


_EPOCH = f"make_timestamp(CAST(trunc(CAST({_cell('Timestamp')} AS DECIMAL(38,18)) * 1000000) AS BIGINT))"
_VALUES = ", ".join(f'"{c}"' for c in ("Timestamp",) + _BAR_TEXT)

ARCHIVE_SCAN_SQL = (
    f"SELECT seq, symbol, {_EPOCH} AS \"Timestamp\", "
    + ", ".join(_typed(c) for c in _BAR_TEXT)
    + " FROM archive_bars"
)
EPOCH_TO_TIMESTAMP_SQL = f"SELECT seq, {_EPOCH} AS ts FROM archive_bars"
FORWARD_FILL_SQL = (
    "SELECT seq, symbol, "
    + ", ".join(f'last_value("{c}" IGNORE NULLS) OVER w AS "{c}"' for c in ("Timestamp",) + _BAR_TEXT)
    + f" FROM ({ARCHIVE_SCAN_SQL}) "
    "WINDOW w AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
DROP_INCOMPLETE_ROWS_SQL = (
    f"SELECT * FROM ({FORWARD_FILL_SQL}) WHERE "
    + " AND ".join(f'"{c}" IS NOT NULL' for c in ("Timestamp",) + _BAR_TEXT)
)
TAIL_ROWS_SQL = (
    f"SELECT seq, symbol, {_VALUES} FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) AS rn FROM ({DROP_INCOMPLETE_ROWS_SQL})"
    ") WHERE rn <= 100000"
)
BATCH_BOUNDS_SQL = f'SELECT symbol, min("Timestamp") AS min_ts, max("Timestamp") AS max_ts FROM ({TAIL_ROWS_SQL}) GROUP BY symbol'
REPLACE_RANGE_SQL = (
    f"WITH batch AS ({TAIL_ROWS_SQL}), bounds AS ({BATCH_BOUNDS_SQL}) "
    f"SELECT symbol, {_VALUES} FROM bronze_bars b WHERE NOT EXISTS ("
    'SELECT 1 FROM bounds r WHERE r.symbol = b.symbol AND b."Timestamp" BETWEEN r.min_ts AND r.max_ts) '
    f"UNION ALL SELECT symbol, {_VALUES} FROM batch"
)
FULL_BACKFILL_SQL = (
    f"WITH batch AS ({DROP_INCOMPLETE_ROWS_SQL}), "
    'bounds AS (SELECT symbol, min("Timestamp") AS min_ts, max("Timestamp") AS max_ts FROM batch GROUP BY symbol) '
    f"SELECT symbol, {_VALUES} FROM bronze_bars b WHERE NOT EXISTS ("
    'SELECT 1 FROM bounds r WHERE r.symbol = b.symbol AND b."Timestamp" BETWEEN r.min_ts AND r.max_ts) '
    f"UNION ALL SELECT symbol, {_VALUES} FROM batch"
)


def archive_and_live_bars(spark: SparkSession, data_dir: str, n: int = DEFAULT_TAIL) -> DataFrame:
    """The cleaned archive batch and the landed live bars as one bar set, duplicates kept."""
    batch = archive_clean_batch(spark, data_dir, n).select(*BAR_COLUMNS)
    return batch.unionByName(landed_quote_bars(spark, data_dir))


HYBRID_UNION_SQL = f"SELECT symbol, {_VALUES} FROM ({TAIL_ROWS_SQL}) UNION ALL {QUOTE_BARS_SQL}"
