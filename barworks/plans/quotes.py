"""The live job: landed quote payloads to bars appended to bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.plans.inputs import read_input
from barworks.sources.layers import Layers
from barworks.sources.quotes import decode_quotes, quote_bars, quote_rejects


def load_quotes(layers: Layers, payloads: DataFrame, load_id: str | None = None) -> None:
    """Decode landed quotes, skip failed ones and append the bars to bronze, duplicates kept.

    Running it twice over the same landed rows appends them twice.
    """
    layers.append_bronze(quote_bars(decode_quotes(payloads)), load_id)


def write_rejects(payloads: DataFrame, path: str) -> None:
    """Append the landed rows and members that yield no bar to a quarantine table."""
    quote_rejects(payloads).write.mode("append").parquet(path)


# Jobs over the tables of a data folder ------------------------------------


def landed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per decodable member of every landed quote payload."""
    return decode_quotes(read_input(spark, data_dir, "quote_payloads"))


def landed_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """A bronze bar per decoded landed quote."""
    return quote_bars(landed_quotes(spark, data_dir))


def landed_quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows and members that yield no bar, with the reason."""
    return quote_rejects(read_input(spark, data_dir, "quote_payloads"))


# Reference SQL (DuckDB, tables as views under their names) -----------------

_OBJECT = "coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)"
_MEMBERS = (
    "SELECT received_at, batch_id, payload, member, "
    "json_extract(payload, '$.\"' || replace(member, '\"', '\\\"') || '\"') AS mj FROM ("
    "SELECT *, unnest(json_keys(payload)) AS member FROM quote_payloads "
    "WHERE coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false))"
)
_COMPLETE = "(json_type(mj) = 'OBJECT' AND list_has_all(json_keys(mj), ['usd', 'usd_24h_high', 'usd_24h_low', 'usd_24h_vol']))"
QUOTE_DECODE_SQL = (
    "SELECT received_at, batch_id, member AS symbol, "
    "CAST(json_extract_string(mj, '$.usd') AS DECIMAL(20,8)) AS usd, "
    "CAST(json_extract_string(mj, '$.usd_24h_high') AS DECIMAL(20,8)) AS usd_24h_high, "
    "CAST(json_extract_string(mj, '$.usd_24h_low') AS DECIMAL(20,8)) AS usd_24h_low, "
    "CAST(json_extract_string(mj, '$.usd_24h_vol') AS DECIMAL(28,8)) AS usd_24h_vol "
    f"FROM ({_MEMBERS}) WHERE {_COMPLETE}"
)
_BARS = (
    'SELECT symbol, received_at AS "Timestamp", usd AS "Open", usd_24h_high AS "High", usd_24h_low AS "Low", '
    'usd AS "Close", usd_24h_vol AS "Volume", usd AS "Weighted_Price"'
)
QUOTE_BARS_SQL = f"{_BARS} FROM ({QUOTE_DECODE_SQL})"
QUOTE_BARS_WITH_BATCH_SQL = f"{_BARS}, batch_id FROM ({QUOTE_DECODE_SQL})"
QUOTE_REJECTS_SQL = (
    "SELECT received_at, batch_id, payload, CAST(NULL AS VARCHAR) AS member, "
    f"CASE WHEN NOT {_OBJECT} THEN 'unparsable' ELSE 'empty' END AS reason "
    f"FROM quote_payloads WHERE NOT {_OBJECT} OR len(json_keys(CASE WHEN {_OBJECT} THEN payload END)) = 0 "
    f"UNION ALL SELECT received_at, batch_id, payload, member, 'incomplete' AS reason FROM ({_MEMBERS}) "
    f"WHERE NOT coalesce({_COMPLETE}, false)"
)
LIVE_QUOTE_LOAD_SQL = f"SELECT * FROM bronze_bars UNION ALL {QUOTE_BARS_SQL}"
APPEND_BY_NAME_SQL = (
    'SELECT * FROM bronze_bars UNION ALL SELECT symbol, "Timestamp", "Open", "High", "Low", "Close", '
    f'CAST(NULL AS DECIMAL(28,8)) AS "Volume", "Weighted_Price" FROM ({QUOTE_BARS_SQL})'
)
