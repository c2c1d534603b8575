"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from barworks.schemas import BAR_SCHEMA, SILVER_SCHEMA


def D(x):
    return None if x is None else Decimal(str(x))


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def bars(spark, rows):
    """rows: (symbol, time text, open, high, low, close, volume, weighted)."""
    data = [
        (r[0], ts(r[1]), D(r[2]), D(r[3]), D(r[4]), D(r[5]), D(r[6]), D(r[7]))
        for r in rows
    ]
    return spark.createDataFrame(data, BAR_SCHEMA)


def silver(spark, rows):
    """rows: (symbol, date text, high, low, avg, volume)."""
    data = [
        (r[0], dt.date.fromisoformat(r[1]), D(r[2]), D(r[3]), None if r[4] is None else float(r[4]), D(r[5]))
        for r in rows
    ]
    return spark.createDataFrame(data, SILVER_SCHEMA)


def sorted_rows(df, *cols):
    rows = [tuple(r) for r in (df.select(*cols) if cols else df).collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))
