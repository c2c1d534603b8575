"""Table changes as pure functions of (existing rows, incoming rows)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.operators.clean import batch_bounds
from barworks.staging import stage


class UnknownColumnsError(ValueError):
    """Incoming rows carry columns that the target table does not have."""


def align_by_name(incoming: DataFrame, target: T.StructType, ignore: Sequence[str] = ()) -> DataFrame:
    """Shape ``incoming`` like ``target`` by exact, case-sensitive column name.

    A target column absent from the input becomes NULL; an input column that
    the target lacks raises :class:`UnknownColumnsError` naming it, before
    anything is computed or written.
    """
    names = [f.name for f in target.fields]
    unknown = [c for c in incoming.columns if c not in names and c not in ignore]
    if unknown:
        raise UnknownColumnsError(f"columns not in the target table: {', '.join(unknown)}")
    return incoming.select(
        *[
            (F.col(f"`{f.name}`") if f.name in incoming.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )


def replace_range(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = ("symbol",),
    ts: str = "Timestamp",
) -> DataFrame:
    """Existing rows outside each key's batch span (both ends inclusive), plus every batch row.

    Rows of other keys, rows with a NULL time and duplicates stay; an empty
    batch changes nothing; applying the same batch twice equals applying it
    once.  The bounds table has one row per key, so the anti join is cheap.
    """
    bounds = stage(batch_bounds(batch, keys, ts), "bounds")
    cond = existing[ts].between(bounds["min_ts"], bounds["max_ts"])
    for k in keys:
        cond = cond & (existing[k] == bounds[k])
    kept = existing.join(bounds, cond, "left_anti")
    return kept.unionByName(batch.select(*existing.columns))


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert incoming rows and let them replace existing rows with the same key, NULLs included."""
    key = list(key)
    kept = existing.join(incoming.select(*key), key, "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))
