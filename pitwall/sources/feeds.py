"""Declarations of the eight raw feeds.

A delivery is a folder ``<landing>/<yyyy-MM-dd>/`` holding one file or folder per feed.
Each feed declares how it is delivered (format, reader options, path), its schema as
delivered (field names as in the source export; ids are BIGINT so id spaces never
overflow as the data grows), how it maps to its processed table, its key and how the
processed table is loaded: ``snapshot`` feeds replace the whole table on every
delivery, ``fact`` feeds are upserted by key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import event_timestamp, full_name


@dataclass(frozen=True)
class Feed:
    name: str
    path: str                      # file or folder inside a delivery folder
    format: str                    # "csv" or "json"
    schema: str                    # DDL of the delivered fields
    columns: Callable[[], list[Column]]   # processed columns, before audit columns
    keys: tuple[str, ...]          # key of the processed table
    kind: str                      # "snapshot" or "fact"
    options: dict = field(default_factory=dict)
    partition_by: str | None = None

    @property
    def field_names(self) -> list[str]:
        return [part.strip().split(" ", 1)[0] for part in split_ddl(self.schema)]

    def to_processed(self, raw: DataFrame) -> DataFrame:
        """Rename, derive and drop delivered fields into the processed columns."""
        return raw.select(*self.columns())


def split_ddl(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    return [p for p in (x.strip() for x in parts) if p]


def _c(src: str, dst: str | None = None) -> Column:
    return F.col(src).alias(dst or src)


CIRCUITS = Feed(
    name="circuits", path="circuits.csv", format="csv", options={"header": "true"},
    schema="circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
           "lat DOUBLE, lng DOUBLE, alt INT, url STRING",
    columns=lambda: [_c("circuitId", "circuit_id"), _c("circuitRef", "circuit_ref"), _c("name"),
                     _c("location"), _c("country"), _c("lat", "latitude"), _c("lng", "longitude"),
                     _c("alt", "altitude")],
    keys=("circuit_id",), kind="snapshot",
)

RACES = Feed(
    name="races", path="races.csv", format="csv", options={"header": "true"},
    schema="raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
           "time STRING, url STRING",
    columns=lambda: [_c("raceId", "race_id"), _c("year", "race_year"), _c("round"),
                     _c("circuitId", "circuit_id"), _c("name"),
                     event_timestamp("date", "time").alias("race_timestamp")],
    keys=("race_id",), kind="snapshot", partition_by="race_year",
)

CONSTRUCTORS = Feed(
    name="constructors", path="constructors.json", format="json",
    schema="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    columns=lambda: [_c("constructorId", "constructor_id"), _c("constructorRef", "constructor_ref"),
                     _c("name"), _c("nationality")],
    keys=("constructor_id",), kind="snapshot",
)

DRIVERS = Feed(
    name="drivers", path="drivers.json", format="json",
    schema="driverId BIGINT, driverRef STRING, number INT, code STRING, "
           "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
    columns=lambda: [_c("driverId", "driver_id"), _c("driverRef", "driver_ref"), _c("number"),
                     _c("code"), full_name("name").alias("name"), _c("dob"), _c("nationality")],
    keys=("driver_id",), kind="snapshot",
)

RESULTS = Feed(
    name="results", path="results.json", format="json",
    schema="resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
           "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
           "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
           "fastestLapSpeed FLOAT, statusId STRING",
    columns=lambda: [_c("resultId", "result_id"), _c("raceId", "race_id"), _c("driverId", "driver_id"),
                     _c("constructorId", "constructor_id"), _c("number"), _c("grid"), _c("position"),
                     _c("positionText", "position_text"), _c("positionOrder", "position_order"),
                     _c("points"), _c("laps"), _c("time"), _c("milliseconds"),
                     _c("fastestLap", "fastest_lap"), _c("rank"),
                     _c("fastestLapTime", "fastest_lap_time"),
                     _c("fastestLapSpeed", "fastest_lap_speed")],
    keys=("result_id", "race_id"), kind="fact", partition_by="race_id",
)

PIT_STOPS = Feed(
    name="pit_stops", path="pit_stops.json", format="json", options={"multiLine": "true"},
    schema="raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
           "milliseconds INT",
    columns=lambda: [_c("raceId", "race_id"), _c("driverId", "driver_id"), _c("stop"), _c("lap"),
                     _c("time"), _c("duration"), _c("milliseconds")],
    keys=("race_id", "driver_id", "stop"), kind="fact", partition_by="race_id",
)

LAP_TIMES = Feed(
    name="lap_times", path="lap_times", format="csv",
    schema="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    columns=lambda: [_c("raceId", "race_id"), _c("driverId", "driver_id"), _c("lap"),
                     _c("position"), _c("time"), _c("milliseconds")],
    keys=("race_id", "driver_id", "lap"), kind="fact", partition_by="race_id",
)

QUALIFYING = Feed(
    name="qualifying", path="qualifying", format="json", options={"multiLine": "true"},
    schema="qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
           "position INT, q1 STRING, q2 STRING, q3 STRING",
    columns=lambda: [_c("qualifyId", "qualify_id"), _c("raceId", "race_id"),
                     _c("driverId", "driver_id"), _c("constructorId", "constructor_id"),
                     _c("number"), _c("position"), _c("q1"), _c("q2"), _c("q3")],
    keys=("qualify_id", "race_id"), kind="fact", partition_by="race_id",
)

# Ingestion order of a delivery; dimensions first so a delivery's facts meet their snapshot.
FEEDS: dict[str, Feed] = {f.name: f for f in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS,
                                                PIT_STOPS, LAP_TIMES, QUALIFYING)}
SNAPSHOT_FEEDS = [f for f in FEEDS.values() if f.kind == "snapshot"]
FACT_FEEDS = [f for f in FEEDS.values() if f.kind == "fact"]
