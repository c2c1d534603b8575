"""Crew-roster jobs: decode landed rosters, fall back to a default roster, greet each member."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from barworks.operators.records import roster_fallback, roster_fanout
from barworks.plans.inputs import read_input
from barworks.sources.rosters import decode_rosters

# The fallback roster used when a response cannot be used: a count of 12 and
# these twelve crew records.
DEFAULT_NUMBER = 12
DEFAULT_PEOPLE = (
    {"craft": "ISS", "name": "Oleg Kononenko"},
    {"craft": "ISS", "name": "Nikolai Chub"},
    {"craft": "ISS", "name": "Tracy Caldwell Dyson"},
    {"craft": "ISS", "name": "Matthew Dominick"},
    {"craft": "ISS", "name": "Michael Barratt"},
    {"craft": "ISS", "name": "Jeanette Epps"},
    {"craft": "ISS", "name": "Alexander Grebenkin"},
    {"craft": "ISS", "name": "Butch Wilmore"},
    {"craft": "ISS", "name": "Sunita Williams"},
    {"craft": "Tiangong", "name": "Li Guangsu"},
    {"craft": "Tiangong", "name": "Li Cong"},
    {"craft": "Tiangong", "name": "Ye Guangfu"},
)
DEFAULT_GREETING = "Hello! :)"


def rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed roster decoded: parsed flag, own count, crew list and list length."""
    return decode_rosters(read_input(spark, data_dir, "roster_payloads")).drop("_keys")


def rosters_with_fallback(
    spark: SparkSession,
    data_dir: str,
    default_number: int = DEFAULT_NUMBER,
    default_people: Iterable[Mapping[str, str]] = DEFAULT_PEOPLE,
) -> DataFrame:
    """Every landed roster, with the default count and list where it is unusable."""
    decoded = decode_rosters(read_input(spark, data_dir, "roster_payloads"))
    return roster_fallback(decoded, default_number, default_people)


def crew_messages(spark: SparkSession, data_dir: str, greeting: str = DEFAULT_GREETING) -> DataFrame:
    """One greeting message per crew member of every landed roster, after the fallback."""
    return roster_fanout(rosters_with_fallback(spark, data_dir), greeting)


# Reference SQL (DuckDB, tables as views under their names) -----------------

_ROSTER_OBJECT = "coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)"
_PEOPLE = (
    "CASE WHEN json_type(payload, '$.people') = 'ARRAY' THEN "
    "CAST(json_transform(json_extract(payload, '$.people'), '[{\"craft\": \"VARCHAR\", \"name\": \"VARCHAR\"}]') "
    "AS STRUCT(craft VARCHAR, name VARCHAR)[]) END"
)
ROSTER_DECODE_SQL = (
    f"SELECT received_at, {_ROSTER_OBJECT} AS parsed, "
    f"CASE WHEN {_ROSTER_OBJECT} THEN try_cast(json_extract_string(payload, '$.number') AS BIGINT) END AS number, "
    f"CASE WHEN {_ROSTER_OBJECT} THEN {_PEOPLE} END AS people, "
    f"CAST(CASE WHEN {_ROSTER_OBJECT} THEN len({_PEOPLE}) END AS INTEGER) AS listed "
    "FROM roster_payloads"
)


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_DEFAULT_PEOPLE_SQL = (
    "["
    + ", ".join(f"{{'craft': {_sql_text(p['craft'])}, 'name': {_sql_text(p['name'])}}}" for p in DEFAULT_PEOPLE)
    + "]::STRUCT(craft VARCHAR, name VARCHAR)[]"
)
ROSTER_FALLBACK_SQL = (
    "SELECT received_at, NOT valid AS used_default, "
    f"CASE WHEN valid THEN number ELSE {DEFAULT_NUMBER} END AS number, "
    f"CASE WHEN valid THEN people ELSE {_DEFAULT_PEOPLE_SQL} END AS people FROM ("
    f"SELECT received_at, CASE WHEN {_ROSTER_OBJECT} THEN try_cast(json_extract_string(payload, '$.number') AS BIGINT) END AS number, "
    f"CASE WHEN {_ROSTER_OBJECT} THEN {_PEOPLE} END AS people, "
    f"coalesce(CASE WHEN {_ROSTER_OBJECT} THEN list_contains(json_keys(payload), 'number') "
    "AND list_contains(json_keys(payload), 'people') END, false) AS valid FROM roster_payloads)"
)
ROSTER_FANOUT_SQL = (
    "SELECT received_at, CAST(i - 1 AS INTEGER) AS position, people[i].name AS name, people[i].craft AS craft, "
    f"people[i].name || ' is currently in space flying on the ' || people[i].craft || '! ' || {_sql_text(DEFAULT_GREETING)} AS message "
    f"FROM (SELECT received_at, people, unnest(generate_series(1, len(people))) AS i FROM ({ROSTER_FALLBACK_SQL}))"
)
