"""Registry of the warehouse entities.

Each entity has a declared schema (the column names, order and types every
silver and gold table must have), a kind (dimension or fact) and derived table
names.  Only this module and the per-entity cleaning rules know about the
racing data model; every operator is a generic ``DataFrame -> DataFrame``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

DIMENSION = "dim"
FACT = "fact"

SILVER = "silver"
GOLD = "gold"

# The missing-value marker of the raw extracts: a backslash followed by N.
MARKER = "\\N"


@dataclass(frozen=True)
class Entity:
    """One warehouse entity: its name, kind and declared column list."""

    name: str
    kind: str
    ddl: str
    key: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def is_dimension(self) -> bool:
        return self.kind == DIMENSION

    @property
    def gold_name(self) -> str:
        """``Dim`` or ``Fact`` followed by the capitalised words of the name."""
        prefix = "Dim" if self.is_dimension else "Fact"
        return prefix + "".join(w.capitalize() for w in self.name.split("_"))

    def table_name(self, layer: str) -> str:
        """The table's name inside its layer: the entity name in silver, the
        dimensional name in gold."""
        return self.name if layer == SILVER else self.gold_name


# Declared silver and gold schemas, in declared column order.
_DECLARED = [
    ("circuits", DIMENSION, "circuitId",
     "circuitId INT, circuitRef STRING, name STRING, location STRING, country STRING, "
     "lat DOUBLE, lng DOUBLE, alt DOUBLE, url STRING"),
    ("seasons", DIMENSION, "year",
     "year INT, url STRING"),
    ("races", DIMENSION, "raceId",
     "raceId INT, year INT, round INT, circuitId INT, name STRING, date DATE, time TIMESTAMP, "
     "url STRING, fp1_date DATE, fp1_time TIMESTAMP, fp2_date DATE, fp2_time TIMESTAMP, "
     "fp3_date DATE, fp3_time TIMESTAMP, quali_date DATE, quali_time TIMESTAMP, "
     "sprint_date DATE, sprint_time TIMESTAMP"),
    ("constructors", DIMENSION, "constructorId",
     "constructorId INT, constructorRef STRING, name STRING, nationality STRING, url STRING"),
    ("status", DIMENSION, "statusId",
     "statusId INT, status STRING"),
    ("drivers", DIMENSION, "driverId",
     "driverId INT, driverRef STRING, number STRING, code STRING, forename STRING, "
     "surname STRING, dob DATE, nationality STRING, url STRING"),
    ("constructor_results", FACT, "constructorResultsId",
     "constructorResultsId INT, raceId INT, constructorId INT, points DOUBLE, status STRING"),
    ("driver_standings", FACT, "driverStandingsId",
     "driverStandingsId INT, raceId INT, driverId INT, points DOUBLE, position INT, "
     "positionText STRING, wins INT"),
    ("constructor_standings", FACT, "constructorStandingsId",
     "constructorStandingsId INT, raceId INT, constructorId INT, points DOUBLE, position INT, "
     "positionText STRING, wins INT"),
    ("pit_stops", FACT, "pitStopsId",
     "pitStopsId INT, raceId INT, driverId INT, stop INT, lap INT, time STRING, "
     "duration DOUBLE, milliseconds BIGINT"),
    ("lap_times", FACT, "lapTimesId",
     "lapTimesId BIGINT, raceId INT, driverId INT, lap INT, position INT, time STRING, "
     "milliseconds BIGINT"),
    ("results", FACT, "resultId",
     "resultId INT, raceId INT, driverId INT, constructorId INT, number INT, grid INT, "
     "position INT, positionText STRING, positionOrder INT, points DOUBLE, laps INT, "
     "time STRING, milliseconds BIGINT, fastestLap INT, rank INT, fastestLapTime STRING, "
     "fastestLapSpeed DOUBLE, statusId INT"),
    ("sprint_results", FACT, "sprintResultsId",
     "sprintResultsId INT, raceId INT, driverId INT, constructorId INT, number INT, grid INT, "
     "position INT, positionText STRING, positionOrder INT, points INT, laps INT, time STRING, "
     "milliseconds BIGINT, fastestLap INT, fastestLapTime STRING, statusId INT"),
    ("qualifying", FACT, "qualifyId",
     "qualifyId INT, raceId INT, driverId INT, constructorId INT, number INT, position INT, "
     "q1 STRING, q2 STRING, q3 STRING"),
]

ENTITIES: dict[str, Entity] = {
    name: Entity(name, kind, ddl, key) for name, kind, key, ddl in _DECLARED
}

# Raw extracts shipped as files, in the order a full load applies them:
# races must be stored before pit stops, whose cleaning reads silver races.
RAW_TABLES = [
    "circuits", "constructors", "drivers", "races", "results", "sprint_results",
    "qualifying", "lap_times", "pit_stops", "driver_standings",
    "constructor_standings", "constructor_results",
]

# Entities promoted to gold by a full warehouse load.
GOLD_PROMOTED = [
    "circuits", "constructors", "drivers", "races", "results",
    "driver_standings", "constructor_standings",
]


def entity(name: str) -> Entity:
    try:
        return ENTITIES[name]
    except KeyError:
        raise KeyError(f"unknown entity {name!r}; known: {sorted(ENTITIES)}") from None
