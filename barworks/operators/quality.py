"""Data-quality checks over bronze."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.schemas import VALUE_COLUMNS


class QualityGateError(ValueError):
    """Raised when bronze holds bars without a closing price."""


def null_price_gate(bronze: DataFrame) -> DataFrame:
    """One row: ``null_close``, the rows whose Close is NULL, and ``passed`` when there are none."""
    return bronze.agg(F.count_if(F.col("Close").isNull()).cast("long").alias("null_close")).select(
        "null_close", (F.col("null_close") == 0).alias("passed")
    )


def enforce_gate(report: DataFrame) -> int:
    """Fail with the count when the gate report did not pass; return the count otherwise."""
    row = report.first()
    count = int(row["null_close"]) if row is not None else 0
    check_closes(count)
    return count


def check_closes(missing: int) -> None:
    """Fail if bronze has rows without a Close."""
    if missing:
        raise QualityGateError(f"quality gate failed: {missing} bronze rows have a NULL Close")


def bronze_quality_counts(bronze: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per key: rows, NULLs per bar column and rows whose Close is zero."""
    def nulls(c: str) -> F.Column:
        return F.count_if(F.col(c).isNull()).cast("long")

    return bronze.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        *[nulls(c).alias(f"null_{c.lower()}") for c in VALUE_COLUMNS],
        F.count_if(F.col("Close") == 0).cast("long").alias("zero_close"),
    )
