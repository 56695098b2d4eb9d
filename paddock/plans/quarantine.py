"""Holds back fact rows whose race, driver, team or status is not loaded yet.

A row is accepted once every id it has is known.  Until then it is held with the ids
it misses, and each delivery checks the held rows again.

A delivery's rows are written to a folder of its own, and count only once the log
names that folder.  So a run that stops leaves nothing behind that is read, and a
delivery that is run again after it was logged changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The table that makes each id known.
PARENTS = {"raceId": "races", "driverId": "drivers", "constructorId": "constructors",
           "statusId": "status"}
_IDS = "array<struct<column_name:string,missing_id:bigint>>"
#: At most so many unknown ids of a column, some 20 MB, are broadcast to the rows.
_BROADCAST_IDS = 1 << 18


class Quarantine:
    """Accepted and held fact rows below ``root``, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _folders(self, until: int | None = None) -> dict[int, str]:
        """The folder of each delivery in the log, by number."""
        try:
            log = self.spark.read.schema("delivery int, folder string").parquet(f"{self.root}/log")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        rows = log.groupBy("delivery").agg(F.min("folder").alias("folder")).orderBy("delivery").collect()
        return {r.delivery: f"{self.root}/{r.folder}" for r in rows if until is None or r.delivery <= until}

    def known_ids(self, delivery: int | None = None) -> DataFrame:
        """(column_name, known_id) of all deliveries, or of those up to the given one."""
        paths = [f"{folder}/known" for folder in self._folders(delivery).values()]
        return self.spark.read.parquet(*paths).distinct()

    def accepted(self, table: str) -> DataFrame:
        """The table's accepted rows of all deliveries."""
        parts = [self._rows(folder, table) for folder in self._folders().values()]
        return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
                .where("_accepted").drop("_accepted", "waited_for", "missing"))

    def held(self, table: str, delivery: int | None = None) -> DataFrame:
        """The rows held after the latest delivery, or the given one, with the ids that
        each of them misses (``missing``)."""
        return (self._rows(list(self._folders(delivery).values())[-1], table)
                .where("not _accepted").drop("_accepted", "waited_for"))

    def _rows(self, folder: str, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{folder}/{table}")

    def receive(self, delivery: int, tables: Mapping[str, DataFrame]) -> None:
        """Takes in a delivery of parent and fact tables, in order of their numbers.
        Every fact table must be in the first one; later ones may lack some."""
        earlier = self._folders()
        if delivery in earlier:
            return
        folder = f"delivery-{delivery}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        new_ids = [tables[parent].select(F.lit(column).alias("column_name"),
                                         F.col(column).cast("bigint").alias("known_id"))
                   for column, parent in PARENTS.items() if parent in tables]
        none = self.spark.createDataFrame([], "column_name string, known_id bigint")
        reduce(DataFrame.unionByName, new_ids, none).distinct().write.parquet(f"{path}/known")
        known = self.spark.read.parquet(f"{path}/known", *[f"{f}/known" for f in earlier.values()])

        last = list(earlier.values())[-1] if earlier else None
        facts = {name: df for name, df in tables.items() if name not in PARENTS.values()}
        waiting = set() if last is None else self._held_tables(last)
        names = sorted(facts.keys() | waiting)

        def sort_out(name: str) -> None:
            parts = []
            if name in facts:
                parts.append(facts[name].withColumn("waited_for", F.array().cast(_IDS)))
            if name in waiting:
                parts.append(self.held(name).withColumnRenamed("missing", "waited_for"))
            rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
            _unknown_ids(rows, known).write.parquet(f"{path}/unknown/{name}")
            unknown = self.spark.read.schema("column_name string, missing_id bigint").parquet(f"{path}/unknown/{name}")
            _with_missing(rows, unknown).write.parquet(f"{path}/{name}")

        with ThreadPoolExecutor(4) as pool:
            list(pool.map(sort_out, names))
        (self.spark.createDataFrame([(n,) for n in names], "name string")
         .coalesce(1).write.parquet(f"{path}/tables"))
        (self.spark.createDataFrame([(delivery, folder)], "delivery int, folder string")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/log"))

    def _held_tables(self, folder: str) -> set[str]:
        return {r.name for r in self.spark.read.parquet(f"{folder}/tables").collect()}

    def releases(self, delivery: int) -> DataFrame:
        """What a delivery released: per table, column and id that was unknown before
        it, the rows that waited for the id, whether it arrived, and how many of those
        rows are accepted now.  A row that missed several ids counts under each."""
        folders = self._folders(delivery)
        waited = reduce(DataFrame.unionByName, [
            self._rows(folders[delivery], name).where("size(waited_for) > 0")
            .select(F.lit(name).alias("table_name"), "_accepted", F.inline("waited_for"))
            for name in sorted(self._held_tables(folders[delivery]))])
        counted = waited.groupBy("table_name", "column_name", "missing_id").agg(
            F.count("*").alias("waiting_rows"), F.count_if("_accepted").alias("released_rows"))
        known = self.known_ids(delivery).withColumnsRenamed({"known_id": "missing_id"})
        return (counted.join(known.withColumn("_known", F.lit(True)), ["column_name", "missing_id"], "left")
                .select("table_name", "column_name", "missing_id", "waiting_rows",
                        F.col("_known").isNotNull().alias("arrived"), "released_rows"))


def _id_columns(rows: DataFrame) -> list[str]:
    return [c for c in PARENTS if c in rows.columns]


def _unknown_ids(rows: DataFrame, known: DataFrame) -> DataFrame:
    """(column_name, missing_id): the distinct ids in ``rows`` that are not known, few as
    a rule.  NULL is no id."""
    ids = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("missing_id"))
                    for c in _id_columns(rows)]).cast(_IDS)
    return (rows.select(F.inline(ids)).where("missing_id IS NOT NULL").distinct()
            .join(known.withColumnsRenamed({"known_id": "missing_id"}), ["column_name", "missing_id"], "left_anti"))


def _with_missing(rows: DataFrame, unknown: DataFrame) -> DataFrame:
    """``rows`` with ``missing``, those of their ids that are in ``unknown``, and
    ``_accepted``.  ``unknown`` is counted first: rows stay where they are, unless a
    column has too many unknown ids to broadcast.  Either way a task holds ids, not rows."""
    counts = {r.column_name: r["count"] for r in unknown.groupBy("column_name").count().collect()}
    columns = [c for c in _id_columns(rows) if c in counts]
    missing = []
    for column in columns:
        ids = unknown.where(F.col("column_name") == column).select(F.col("missing_id").alias(f"_{column}"))
        ids = F.broadcast(ids) if counts[column] <= _BROADCAST_IDS else ids.hint("shuffle_hash")
        rows = rows.join(ids, F.col(column) == F.col(f"_{column}"), "left")
        missing.append(F.when(F.col(f"_{column}").isNotNull(), F.struct(
            F.lit(column).alias("column_name"), F.col(f"_{column}").alias("missing_id"))))
    return (rows.withColumn("missing", F.array_compact(F.array(*missing)).cast(_IDS))
            .drop(*[f"_{c}" for c in columns]).withColumn("_accepted", F.size("missing") == 0))
