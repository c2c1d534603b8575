"""Parsing raw text cells into typed values with built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Seconds text is parsed at this scale before truncation to microseconds.
_EPOCH_TEXT = T.DecimalType(38, 18)
_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def json_object(payload: Column) -> Column:
    """The payload if it is one JSON object and nothing else, otherwise NULL.

    The parser stops after the first value; as an array element, a payload with
    anything behind its object is not valid JSON or counts as several values.
    """
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    return F.when(F.json_object_keys(payload).isNotNull() & alone, payload)


# Characters stripped from both ends of a cell: space, tab, carriage return, line feed.
WHITE_SPACE = " \t\r\n"


def missing_to_null(cell: Column) -> Column:
    """Trimmed text of a cell, or NULL when the cell is NULL, blank or a NaN token in any case."""
    text = F.trim(cell, F.lit(WHITE_SPACE))
    return F.when(F.lower(text).isin("", "nan"), F.lit(None).cast("string")).otherwise(text)


def parse_decimal(cell: Column, dtype: T.DecimalType, what: str) -> Column:
    """Text to a decimal rounded half away from zero; missing tokens give NULL.

    Text that is neither missing nor a number, or a number too large for
    ``dtype``, raises an error naming ``what``, so that a garbled export fails
    the job instead of loading as NULL.
    """
    text = missing_to_null(cell)
    failure = F.raise_error(F.concat(F.lit(f"{what} is not a number within {dtype.simpleString()}: "), text))
    # the number is read once; only a cell without one is looked at again
    return F.coalesce(text.try_cast(dtype), F.when(text.isNotNull(), failure))


def epoch_seconds_to_ntz(cell: Column) -> Column:
    """Unix seconds text to a zone-less UTC timestamp, truncated to the microsecond.

    The microseconds are added to a zone-less 1970-01-01, so the result never
    depends on the session time zone.  Blank and NaN cells give NULL; other
    text that is not a number raises an error.
    """
    # short whole numbers, the usual case, need no wide decimals
    whole = F.when(F.length(cell) <= 12, cell.try_cast("long")) * F.lit(1_000_000)
    micros = F.coalesce(whole, (parse_decimal(cell, _EPOCH_TEXT, "Timestamp") * F.lit(1_000_000)).cast("long"))
    return F.timestamp_add("MICROSECOND", micros, F.expr(_NTZ_EPOCH))
