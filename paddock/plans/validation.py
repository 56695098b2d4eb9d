"""Validation of raw extracts and loaded tables.

* :func:`orphan_references` -- rows whose id has no row in the referenced table;
* :func:`duplicate_keys` -- ids occurring in several rows, with their versions;
* :func:`conversion_failures` -- raw text that would silently become NULL;
* :func:`marker_census` -- markers, NULLs, empty and space-padded text cells;
* :func:`schema_conformance` -- loaded tables against their declared schemas.

Child tables are aggregated by id before any join, so an id held by a third
of all rows is a single row by the time it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.functions.cleaning import DATE_FORMAT, TIME_FORMAT, number_text
from paddock.plans.entities import MARKER, SILVER, entity

# (child table, column, parent table): every reference between raw tables.
REFERENCES = [
    ("races", "circuitId", "circuits"),
    ("results", "raceId", "races"),
    ("sprint_results", "raceId", "races"),
    ("qualifying", "raceId", "races"),
    ("lap_times", "raceId", "races"),
    ("pit_stops", "raceId", "races"),
    ("driver_standings", "raceId", "races"),
    ("constructor_standings", "raceId", "races"),
    ("constructor_results", "raceId", "races"),
    ("results", "driverId", "drivers"),
    ("sprint_results", "driverId", "drivers"),
    ("qualifying", "driverId", "drivers"),
    ("lap_times", "driverId", "drivers"),
    ("pit_stops", "driverId", "drivers"),
    ("driver_standings", "driverId", "drivers"),
    ("results", "constructorId", "constructors"),
    ("sprint_results", "constructorId", "constructors"),
    ("qualifying", "constructorId", "constructors"),
    ("constructor_standings", "constructorId", "constructors"),
    ("constructor_results", "constructorId", "constructors"),
]

# Tables keyed by their first column, checked for repeated keys.
KEYED_TABLES = [
    "circuits", "constructors", "drivers", "races", "results", "sprint_results",
    "qualifying", "driver_standings", "constructor_standings", "constructor_results",
]

# Raw text columns with a declared conversion: (table, column, target), where
# the target is a type name, "date" (yyyy-MM-dd) or "time" (HH:mm:ss).
CONVERSIONS = [
    ("circuits", "alt", "double"),
    ("races", "date", "date"),
    ("races", "fp1_date", "date"),
    ("races", "fp2_date", "date"),
    ("races", "fp3_date", "date"),
    ("races", "quali_date", "date"),
    ("races", "sprint_date", "date"),
    ("races", "time", "time"),
    ("races", "fp1_time", "time"),
    ("races", "fp2_time", "time"),
    ("races", "fp3_time", "time"),
    ("races", "quali_time", "time"),
    ("races", "sprint_time", "time"),
    ("results", "position", "int"),
    ("results", "number", "int"),
    ("results", "fastestLap", "int"),
    ("results", "rank", "int"),
    ("results", "milliseconds", "bigint"),
    ("results", "fastestLapSpeed", "double"),
    ("sprint_results", "position", "int"),
    ("sprint_results", "number", "int"),
    ("sprint_results", "fastestLap", "int"),
    ("sprint_results", "milliseconds", "bigint"),
    ("pit_stops", "duration", "double"),
    ("pit_stops", "time", "time"),
]


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orphan_references(tables: Mapping[str, DataFrame],
                      references: Sequence[tuple[str, str, str]] = REFERENCES) -> DataFrame:
    """One row per reference: rows whose non-NULL id is absent from the
    parent (``orphan_rows``, repeats counted) and distinct such ids
    (``orphan_ids``).  Zero rows still give a row of zeros."""
    checks: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent in references:
        checks.setdefault(child, []).append((column, parent))
    # One scan per child counts the ids of all its references together.
    counted = _union_all([
        tables[child].select(F.inline(F.array(*[
            F.struct(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                     F.lit(parent).alias("parent_table"),
                     F.col(column).cast("bigint").alias("_id")) for column, parent in columns])))
        .where(F.col("_id").isNotNull())
        .groupBy("table_name", "column_name", "parent_table", "_id")
        .agg(F.count(F.lit(1)).alias("_n")) for child, columns in checks.items()])
    keys = _union_all([
        tables[parent].select(F.lit(parent).alias("parent_table"),
                              F.col(entity(parent).key).cast("bigint").alias("_id")).distinct()
        for parent in sorted({parent for _, _, parent in references})])
    orphans = (counted.join(keys, ["parent_table", "_id"], "left_anti")
               .groupBy("table_name", "column_name", "parent_table")
               .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_ids")))
    names = ["table_name", "column_name", "parent_table"]
    every = counted.sparkSession.createDataFrame(list(references), names)
    return every.join(orphans, names, "left").select(
        *names, F.coalesce("_rows", F.lit(0)).alias("orphan_rows"),
        F.coalesce("_ids", F.lit(0)).alias("orphan_ids"))


def duplicate_keys(tables: Mapping[str, DataFrame], names: Sequence[str] = KEYED_TABLES) -> DataFrame:
    """Every key value (first column) held by two or more rows of its table:
    ``row_count`` rows, ``versions`` distinct whole rows among them."""
    parts = []
    for name in names:
        df = tables[name]
        key = df.columns[0]
        # Only the rows of repeated keys are compared as a whole.
        repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") >= 2).select(key))
        rows = (df.join(repeated, key, "left_semi").groupBy(*df.columns)
                .agg(F.count(F.lit(1)).alias("_copies")))
        per_key = rows.groupBy(F.col(key).alias("_k")).agg(
            F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        parts.append(per_key.select(
            F.lit(name).alias("table_name"), F.col("_k").cast("bigint").alias("key_value"),
            F.col("row_count").cast("bigint").alias("row_count"), "versions"))
    return _union_all(parts)


def converts(c: Column, target: str) -> Column:
    """The converted value of text ``c`` (NULL when it does not convert)."""
    if target == "date":
        return F.try_to_date(c, DATE_FORMAT)
    if target == "time":
        return F.try_to_timestamp(F.concat(F.lit("1970-01-01 "), c),
                                  F.lit(f"{DATE_FORMAT} {TIME_FORMAT}"))
    return number_text(c).try_cast(target)


def conversion_failures(tables: Mapping[str, DataFrame],
                        checks: Sequence[tuple[str, str, str]] = CONVERSIONS) -> DataFrame:
    """Per checked column: cells neither NULL nor the marker that fail their
    declared conversion (``failures``), and the smallest such text.  One
    aggregation pass per table covers all its checked columns."""
    by_table: dict[str, list[tuple[str, str]]] = {}
    for t, c, target in checks:
        by_table.setdefault(t, []).append((c, target))
    parts = []
    for t, cols in by_table.items():
        df = tables[t]
        aggs = []
        for c, target in cols:
            text = F.col(c).cast("string")
            bad = text.isNotNull() & (text != F.lit(MARKER)) & converts(text, target).isNull()
            aggs.append(F.struct(F.lit(c).alias("column_name"),
                                 F.count_if(bad).alias("failures"),
                                 F.min(F.when(bad, text)).alias("first_failure")))
        one = df.agg(F.array(*aggs).alias("_cols"))
        parts.append(one.select(F.inline("_cols"))
                     .select(F.lit(t).alias("table_name"), "column_name", "failures", "first_failure"))
    return _union_all(parts)


_PADDED = r"^[ \t\n]|[ \t\n]$"


def marker_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per text column of every table: marker cells, NULLs, empty cells and
    non-empty cells starting or ending with white space."""
    parts = []
    for t, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not cols:
            continue
        aggs = [F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(F.col(c) == F.lit(MARKER)).alias("marker_cells"),
            F.count_if(F.col(c).isNull()).alias("null_cells"),
            F.count_if(F.col(c) == F.lit("")).alias("empty_cells"),
            F.count_if((F.col(c) != F.lit("")) & F.col(c).rlike(_PADDED)).alias("padded_cells"))
            for c in cols]
        parts.append(df.agg(F.array(*aggs).alias("_cols")).select(F.inline("_cols"))
                     .select(F.lit(t).alias("table_name"), "column_name", "marker_cells",
                             "null_cells", "empty_cells", "padded_cells"))
    return _union_all(parts)


def table_columns(schemas: Mapping[str, object]) -> list[tuple[str, int, str, str]]:
    """``(table_name, position, column_name, data_type)`` rows of schemas."""
    rows = []
    for label, schema in schemas.items():
        for i, f in enumerate(schema.fields, start=1):
            rows.append((label, i, f.name, f.dataType.simpleString()))
    return rows


class SchemaMismatch(AssertionError):
    """A loaded table differs from its declared schema."""


def schema_conformance(spark, tables: Mapping[str, DataFrame], layer: str = SILVER) -> DataFrame:
    """The user-visible columns of loaded tables (keyed by entity name), as
    ``(table_name, position, column_name, data_type)``.  Raises
    :class:`SchemaMismatch` when any table differs from its declared
    columns, order or types."""
    seen = {f"{layer}.{name}": df.schema for name, df in tables.items()}
    declared = {f"{layer}.{name}": entity(name).schema for name in tables}
    got, want = table_columns(seen), table_columns(declared)
    if got != want:
        diff = sorted(set(got) ^ set(want))
        raise SchemaMismatch(f"loaded tables differ from their declared schemas: {diff}")
    return spark.createDataFrame(got, "table_name string, position int, column_name string, "
                                      "data_type string")


# ------------------------------------------------------------ reference SQL
# Over the raw extracts registered as views under their table names.

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table, "
    f"COUNT(c.{column}) AS orphan_rows, COUNT(DISTINCT c.{column}) AS orphan_ids "
    f"FROM {child} c WHERE c.{column} IS NOT NULL AND c.{column} NOT IN "
    f"(SELECT {entity(parent).key} FROM {parent} WHERE {entity(parent).key} IS NOT NULL)"
    for child, column, parent in REFERENCES)

# The first column of each keyed raw table.
RAW_KEYS = {
    "circuits": "circuitId", "constructors": "constructorId", "drivers": "driverId",
    "races": "raceId", "results": "resultId", "sprint_results": "resultId",
    "qualifying": "qualifyId", "driver_standings": "driverStandingsId",
    "constructor_standings": "constructorStandingsId",
    "constructor_results": "constructorResultsId",
}

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, COUNT(*) AS row_count, "
    f"COUNT(DISTINCT x) AS versions FROM {t} x WHERE {k} IS NOT NULL "
    f"GROUP BY {k} HAVING COUNT(*) >= 2"
    for t, k in RAW_KEYS.items())


def _fails(c: str, target: str) -> str:
    if target == "date":
        conv = f"try_strptime({c}, '%Y-%m-%d')"
    elif target == "time":
        conv = f"try_strptime({c}, '%H:%M:%S')"
    else:
        conv = f"TRY_CAST({c} AS {dict(int='INTEGER', bigint='BIGINT', double='DOUBLE')[target]})"
    return rf"({c} IS NOT NULL AND {c} <> '\N' AND {conv} IS NULL)"


CONVERSION_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {_fails(c, target)}) AS failures, "
    f"MIN({c}) FILTER (WHERE {_fails(c, target)}) AS first_failure FROM {t}"
    for t, c, target in CONVERSIONS)
