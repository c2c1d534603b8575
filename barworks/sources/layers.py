"""The bronze, silver and gold tables, stored under one root.

Each is a :class:`~barworks.sources.tables.MonthlyTable`: split by the calendar month of the bar
(``bar_month``) or of the day (``trade_month``), and changed in one step.  A change rewrites only the months it
touches.  Months rather than days keep the folder count low while still letting date filters skip most of the table.

Bronze also stores ``load_id``, a nullable tag naming the load that wrote a
row, so that a replayed load can tell whether it already landed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.operators.merge import align_by_name
from barworks.schemas import (
    BAR_COLUMNS,
    BAR_SCHEMA,
    DAY_SUMS_SCHEMA,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    SILVER_COLUMNS,
    SILVER_KEY,
    SILVER_SCHEMA,
)
from barworks.sources import tables
from barworks.sources.tables import MonthlyTable, month_of, read_text, replace_text
from barworks.staging import stage

PERIOD = "bar_month"
SILVER_PERIOD = "trade_month"
LOAD_ID = "load_id"
BRONZE_FILE_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField(LOAD_ID, T.StringType())])
LAYER_NAMES = ("bronze", "silver", "gold")
VISIBLE_COLUMNS = {"bronze": BAR_COLUMNS, "silver": SILVER_COLUMNS, "gold": GOLD_COLUMNS}


def in_months(months: Iterable[dt.date | None]) -> Column:
    """Whether a bronze row lies in one of ``months``; None stands for rows without a time."""
    return tables.in_months(PERIOD, months)


class Layers:
    """Read and change the three layer tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = {
            "bronze": MonthlyTable(spark, self.path("bronze"), BRONZE_FILE_SCHEMA, PERIOD, counted="Close"),
            "silver": MonthlyTable(spark, self.path("silver"), SILVER_SCHEMA, SILVER_PERIOD),
            "gold": MonthlyTable(spark, self.path("gold"), GOLD_SCHEMA, SILVER_PERIOD),
            # beside the layers: bars set aside for lack of a Close, and sums that day summaries are made from
            "quarantine": MonthlyTable(spark, self.path("quarantine"), BRONZE_FILE_SCHEMA, PERIOD),
            "day_sums": MonthlyTable(spark, self.path("day_sums"), DAY_SUMS_SCHEMA, SILVER_PERIOD),
        }
        self._views: set[str] = set()

    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def exists(self, layer: str) -> bool:
        return self.tables[layer].exists()

    def change(self, layer: str, rows: DataFrame | None, replaced: Iterable[dt.date | None] | None = ()) -> None:
        """Add rows to a layer and take away all others of the ``replaced`` months (None: of every month), in one step."""
        self.tables[layer].change(rows, replaced)
        self._refresh_views(layer)

    def _refresh_views(self, layer: str) -> None:
        for prefix in self._views:
            self.read(layer).createOrReplaceTempView(f"{prefix}{layer}")

    def read(self, layer: str) -> DataFrame:
        """A layer's rows, without partition and bookkeeping columns."""
        return self.tables[layer].read().select(*VISIBLE_COLUMNS[layer])

    def bronze_with_period(self) -> DataFrame:
        """Bronze rows with the ``bar_month`` partition column, for month-pruned scans."""
        return self.tables["bronze"].read().select(*BAR_COLUMNS, PERIOD)

    def bronze_rows(self) -> DataFrame:
        """Bronze rows with partition and load id, for changes that must keep both."""
        return self.tables["bronze"].read()

    def missing_closes(self) -> int:
        """How many bronze bars have no Close, from counts kept since they were written."""
        return self.tables["bronze"].missing()

    def note_retention(self, cutoff: dt.datetime) -> None:
        """Remember that bronze no longer holds bars before ``cutoff``."""
        path = self.path("retention.txt")
        replace_text(self.spark, path, max(cutoff.isoformat(), read_text(self.spark, path) or ""))

    def first_whole_day(self) -> dt.date | None:
        """The first day whose bars retention has left complete, or None if bronze was never pruned."""
        cutoff = read_text(self.spark, self.path("retention.txt"))
        return (dt.datetime.fromisoformat(cutoff) + dt.timedelta(days=1, microseconds=-1)).date() if cutoff else None

    def ensure(self) -> list[str]:
        """Create missing layers, empty, with their fixed schemas; existing layers keep every row.

        Returns the layers that were created.  Running it again changes nothing.
        """
        created = [layer for layer in LAYER_NAMES if not self.exists(layer)]
        for layer in created:
            self.change(layer, None)
        return created

    # bronze -----------------------------------------------------------------

    @staticmethod
    def _bronze_rows(bars: DataFrame, load_id: str | None) -> DataFrame:
        tagged = LOAD_ID in bars.columns
        aligned = align_by_name(bars, BRONZE_FILE_SCHEMA if tagged else BAR_SCHEMA)
        tag = F.col(LOAD_ID) if tagged else F.lit(load_id)
        return aligned.select(*BAR_COLUMNS, tag.cast("string").alias(LOAD_ID), month_of(F.col("Timestamp")).alias(PERIOD))

    def append_bronze(self, bars: DataFrame, load_id: str | None = None) -> None:
        """Append bars by column name; unknown columns fail before anything is written."""
        self._write_bronze(self._bronze_rows(bars, load_id), ())

    def _write_bronze(self, rows: DataFrame, months: Iterable[dt.date | None]) -> None:
        # Partition by month and day so each task writes few month folders; hashing,
        # unlike ranges, does not compute the rows an extra time to sample them.
        self.change("bronze", rows.repartition(F.col(PERIOD), F.to_date("Timestamp")), months)

    def replace_bronze_months(self, content: DataFrame, months: Iterable[dt.date | None]) -> None:
        """Make ``content`` the whole of bronze in each of ``months``; other months are untouched.

        ``content`` must hold only rows in those months; it may be read from bronze itself.
        """
        months = set(months)
        if months:
            self._write_bronze(self._bronze_rows(content, None), months)

    def put_load(self, bars: DataFrame, load_id: str, months: Iterable[dt.date | None] | None = None) -> None:
        """Make ``bars`` the rows of ``load_id``; rows that an earlier attempt at the same load left are replaced.

        ``bars`` should be a stored table.  A caller that knows their months passes them.
        """
        if months is None:
            months = [r["m"] for r in bars.select(month_of(F.col("Timestamp")).alias("m")).distinct().collect()]
        months = set(months)
        here = self.tables["bronze"].read().where(in_months(months))
        if not here.where(F.col(LOAD_ID) == load_id).limit(1).count():
            self.append_bronze(bars, load_id)
            return
        others = here.where(~F.col(LOAD_ID).eqNullSafe(load_id)).select(*BAR_COLUMNS, LOAD_ID)
        self.replace_bronze_months(others.unionByName(bars.select(*BAR_COLUMNS).withColumn(LOAD_ID, F.lit(load_id))), months)

    # silver and gold --------------------------------------------------------

    def overwrite(self, layer: str, df: DataFrame) -> None:
        """Replace a silver or gold table with ``df``, aligned to its fixed schema by name."""
        rows = align_by_name(df, SILVER_SCHEMA if layer == "silver" else GOLD_SCHEMA)
        self.change(layer, self._by_month(rows), None)

    @staticmethod
    def _by_month(days: DataFrame) -> DataFrame:
        return days.withColumn(SILVER_PERIOD, month_of(F.col("trade_date")))

    def upsert(self, layer: str, incoming: DataFrame, months: Iterable[dt.date] | None = None) -> None:
        """Insert daily rows into silver or gold, replacing rows with the same (symbol, trade_date).

        Only the months holding incoming days are read and rewritten.  A caller
        that knows those months passes them; otherwise they are collected.  The
        incoming rows are staged, since the merge reads them twice.
        """
        schema = SILVER_SCHEMA if layer == "silver" else GOLD_SCHEMA
        self.tables[layer].upsert(stage(self._by_month(align_by_name(incoming, schema)), f"{layer}-incoming"), SILVER_KEY, months)
        self._refresh_views(layer)

    def upsert_silver(self, incoming: DataFrame, months: Iterable[dt.date] | None = None) -> None:
        self.upsert("silver", incoming, months)

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the layers to SQL as temporary views ``<prefix>bronze``, ``<prefix>silver``, ``<prefix>gold``.

        The views follow changes made through this object.  After changes by others, register
        them again.  Returns the view names.
        """
        names = []
        self._views.add(prefix)
        for layer in LAYER_NAMES:
            name = f"{prefix}{layer}"
            self.read(layer).createOrReplaceTempView(name)
            names.append(name)
        return names

    def counts(self) -> DataFrame:
        """One row per layer with its row count."""
        parts = [
            self.read(layer).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(layer).alias("layer"), "rows")
            for layer in LAYER_NAMES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
