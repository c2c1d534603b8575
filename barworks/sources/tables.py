"""Parquet tables that change in one step.

A table is a folder.  Every change writes its rows to a subfolder of its own, split by calendar month, and
then replaces one small file, ``_contents.json``, which lists the month folders that make up the table.  Readers
go by that list, so they see a change whole or not at all, and a job that stops halfway leaves the
table as it was.  A query that began before a change reads the old rows to its end.

One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.operators.merge import upsert_by_key

NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small file's content, or None if there is no such file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file = hadoop.Path(path)
    files = file.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(file):
        return None
    stream = files.open(file)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Give a small file new content in one step: it is written beside the old one and renamed over it."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    file, new = hadoop.Path(path), hadoop.Path(f"{path}.{uuid4().hex}")
    files = file.getFileSystem(conf)
    stream = files.create(new)
    stream.write(bytearray(text.encode()))
    stream.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(files.getUri(), conf).rename(new, file, options)


def month_of(time: Column) -> Column:
    """The first day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(time), "month")


def in_months(period: str, months: Iterable[dt.date | None]) -> Column:
    """Whether a row lies in one of ``months``; None stands for rows without a time."""
    months = set(months)
    dated = F.col(period).isin(sorted(m for m in months if m is not None))
    return dated | F.col(period).isNull() if None in months else dated


class MonthlyTable:
    """Rows by month: ``period`` is the column with the month's first day (NULL for rows without a time).

    ``counted`` names a column whose NULLs are counted as rows are written.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, period: str, counted: str | None = None):
        self.spark, self.path, self.period, self.counted = spark, path, period, counted
        self.schema = T.StructType([*schema.fields, T.StructField(period, T.DateType())])

    def _contents(self) -> dict:
        text = read_text(self.spark, f"{self.path}/_contents.json")
        return json.loads(text) if text else {"parts": [], "replaced": []}

    def exists(self) -> bool:
        return read_text(self.spark, f"{self.path}/_contents.json") is not None

    def _month(self, name: str) -> dt.date | None:
        return None if name == NO_MONTH else dt.date.fromisoformat(name)

    def months(self, missing: bool = False) -> set[dt.date | None]:
        """The months that hold rows, or only those with a row that has no value in the ``counted`` column."""
        return {self._month(p["month"]) for p in self._contents()["parts"] if p["missing"] or not missing}

    def missing(self) -> int:
        """How many rows have no value in the ``counted`` column, from the counts kept with each part."""
        return sum(p["missing"] for p in self._contents()["parts"])

    def read(self) -> DataFrame:
        parts = self._contents()["parts"]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/write={p['write']}/{self.period}={p['month']}" for p in parts]
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
        return rows.select(*self.schema.names)

    def _write(self, rows: DataFrame) -> list[dict]:
        """Write rows to a new folder, which no reader sees yet."""
        name, seen = f"w{uuid4().hex}", Observation()
        folder = f"{self.path}/write={name}"
        rows = rows.select(*self.schema.names)
        if self.counted:
            rows = rows.observe(seen, F.count_if(F.col(self.counted).isNull()).alias("missing"))
        rows.write.partitionBy(self.period).parquet(folder)
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        place = hadoop.Path(folder)
        found = [f.getPath().getName() for f in place.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(place)]
        months = [f.partition("=")[2] for f in found if f.startswith(f"{self.period}=")]
        missing = dict.fromkeys(months, 0)
        if self.counted and seen.get["missing"]:
            # rare, so only then are the new rows looked at again, by month
            new = self.spark.read.schema(self.schema).parquet(folder).filter(F.col(self.counted).isNull())
            missing |= {str(r[0] or NO_MONTH): r[1] for r in new.groupBy(self.period).count().collect()}
        return [{"write": name, "month": m, "missing": missing[m]} for m in months]

    def change(self, rows: DataFrame | None, replaced: Iterable[dt.date | None] | None = ()) -> None:
        """Add ``rows`` and take away all others of the ``replaced`` months (None: of every month), in one step.

        ``rows`` may be read from the table itself.  Where months are replaced, they must lie in them.
        """
        new = [] if rows is None else self._write(rows)
        old = self._contents()
        gone = self.months() if replaced is None else set(replaced)
        stray = {self._month(p["month"]) for p in new} - gone
        if gone and stray and replaced is not None:
            raise ValueError(f"replacement rows fall outside the replaced months: {sorted(stray, key=str)[:5]}")
        leaving = [p for p in old["parts"] if self._month(p["month"]) in gone]
        staying = [p for p in old["parts"] if self._month(p["month"]) not in gone]
        self._commit({"parts": staying + new, "replaced": old["replaced"] + leaving})

    def upsert(self, rows: DataFrame, key: Sequence[str], months: Iterable[dt.date | None] | None = None) -> None:
        """Insert rows and let them replace those with the same key, reading and writing only their months.

        ``rows`` should be a stored table: it is read two or three times.  A caller that knows their months passes them.
        """
        if months is None:
            months = [r[0] for r in rows.select(self.period).distinct().collect()]
        months = set(months)
        if months:
            self.change(upsert_by_key(self.read().where(in_months(self.period, months)), rows, key), months)

    def _commit(self, contents: dict) -> None:
        replace_text(self.spark, f"{self.path}/_contents.json", json.dumps(contents))

    def erase_replaced(self) -> None:
        """Overwrite the files of rows that earlier changes took away.

        No reader sees these rows any more, but queries that began before the change may still be at them.
        Spark overwrites partitions only with rows, so each is left with a single empty one, outside the
        table.  All are done in one job.
        """
        contents = self._contents()
        if not contents["replaced"]:
            return
        places = [(p["write"], self._month(p["month"])) for p in contents["replaced"]]
        rows = self.spark.createDataFrame(places, f"write string, {self.period} date")
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name != self.period]
        rows.select(*empty, "write", self.period).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "write", self.period
        ).parquet(self.path)
        self._commit(contents | {"replaced": []})
