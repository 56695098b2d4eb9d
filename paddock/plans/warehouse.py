"""The layered warehouse: silver and gold catalog tables with load history.

Storage layout, under one root folder shared by the cluster:

* ``<root>/<layer>/<table>/_load_id=<n>/``  -- Parquet catalog tables, one
  partition per load.  ``_load_id`` is storage-only: user reads drop it, and
  an earlier state of a table is a partition filter.
* ``<root>/snapshots/<layer>/<table>.parquet`` -- plain Parquet exports.
* ``<root>/_history`` -- the load history, one row per load, including loads
  that stored nothing.

Loads only append.  A load stores the rows of a full extract that the table
lacks, copies counted: after it, each distinct row is stored as often as its
largest count in any extract so far.  Because the difference is recomputed on
every run, rerunning an interrupted load repairs it without manual clean-up.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from paddock.operators.ordering import dense_ids, expand_counted, surplus_rows
from paddock.operators.relational import mark_shared, null_safe_join_condition
from paddock.plans.entities import GOLD, GOLD_PROMOTED, RAW_TABLES, SILVER, Entity, entity
from paddock.plans.row_index import RowIndex
from paddock.plans.silver import GENERATED_IDS, clean, clean_pit_stops
from paddock.sources.files import read_extract, write_snapshot
from paddock.sources.storage import NUMBER_FILES, TEXT_FILES, stage_frame

LOAD_ID = "_load_id"

HISTORY_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("load_id", LongType(), False),
    StructField("operation", StringType(), False),
    StructField("rows_added", LongType(), False),
    StructField("loaded_at", TimestampType(), False),
    # For gold tables: the newest silver load the promotion covered.
    StructField("source_load_id", LongType(), True),
])


def _file_settings(ent: Entity) -> dict[str, str]:
    """How an entity's table and snapshots are stored.  Those with generated ids are the
    long ones, nearly all numbers."""
    return NUMBER_FILES if ent.name in GENERATED_IDS else TEXT_FILES


def _plain_path(uri: str) -> str:
    """A path without ``file:`` and doubled or closing slashes, for comparison."""
    return re.sub(r"(?<!:)/+", "/", re.sub(r"^file:/*", "/", uri)).rstrip("/")


class Warehouse:
    """Silver and gold layers of catalog tables under ``root``.

    ``silver_db`` and ``gold_db`` are the catalog namespaces of the two
    layers; their logical names in history and reports stay ``silver`` and
    ``gold``.  ``id_partitions`` is the number of range partitions used to
    number new rows of tables with generated ids (default: the session's
    shuffle partitions); size it so one partition of new rows fits a
    task comfortably, e.g. new-row bytes / 256 MB.

    With ``row_buckets``, tables without generated ids keep an index of their rows in so
    many buckets (see :mod:`paddock.plans.row_index`).  A load then shuffles its extract
    but no stored row, which pays for tables much larger than what a load adds.
    """

    def __init__(self, spark: SparkSession, root: str, silver_db: str = SILVER,
                 gold_db: str = GOLD, id_partitions: int | None = None,
                 row_buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dbs = {SILVER: silver_db, GOLD: gold_db}
        self.id_partitions = id_partitions
        self.row_buckets = row_buckets

    # ------------------------------------------------------------------ names
    def label(self, layer: str, ent: Entity | str) -> str:
        ent = entity(ent) if isinstance(ent, str) else ent
        return f"{layer}.{ent.table_name(layer)}"

    def table(self, layer: str, ent: Entity | str) -> str:
        ent = entity(ent) if isinstance(ent, str) else ent
        return f"`{self.dbs[layer]}`.`{ent.table_name(layer)}`"

    def location(self, layer: str, ent: Entity | str) -> str:
        ent = entity(ent) if isinstance(ent, str) else ent
        return f"{self.root}/{layer}/{ent.table_name(layer)}"

    def snapshot_path(self, layer: str, ent: Entity | str) -> str:
        ent = entity(ent) if isinstance(ent, str) else ent
        return f"{self.root}/snapshots/{layer}/{ent.table_name(layer)}.parquet"

    def history_path(self, layer: str | None = None, ent: Entity | str | None = None) -> str:
        """The history folder of one table, or a pattern matching all of
        them.  Each table keeps its own folder, so loads of different tables
        never write into the same directory."""
        if layer is None or ent is None:
            return f"{self.root}/_history/*/*"
        ent = entity(ent) if isinstance(ent, str) else ent
        return f"{self.root}/_history/{layer}/{ent.table_name(layer)}"

    # ---------------------------------------------------------------- catalog
    def create_namespace(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.dbs[layer]}` "
                       f"LOCATION '{self.root}/{layer}'")

    def ensure_table(self, layer: str, ent: Entity | str) -> str:
        """Creates the layer's namespace and the entity's table if missing and
        registers partitions already on storage (a new session sees loads of
        earlier sessions before it computes a difference)."""
        ent = entity(ent) if isinstance(ent, str) else ent
        self.create_namespace(layer)
        t = self.table(layer, ent)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}"
                         for f in ent.schema.fields)
        options = ", ".join(f"'{k}' = '{v}'" for k, v in _file_settings(ent).items())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {t} ({cols}, `{LOAD_ID}` BIGINT) USING parquet "
            f"OPTIONS ({options}) PARTITIONED BY (`{LOAD_ID}`) LOCATION '{self.location(layer, ent)}' "
            f"TBLPROPERTIES ('paddock.entity' = '{ent.name}', 'paddock.layer' = '{layer}')")
        try:
            self.spark.sql(f"ALTER TABLE {t} RECOVER PARTITIONS")
        except Py4JJavaError as exc:  # nothing written yet: the folder is absent
            if "FileNotFoundException" not in str(exc):
                raise
        stored = (self.spark.sql(f"DESCRIBE TABLE EXTENDED {t}").where("col_name = 'Location'")
                  .select("data_type").first()[0])
        if _plain_path(stored) != _plain_path(self.location(layer, ent)):
            raise ValueError(f"table {t} belongs to the warehouse at {stored}, not to {self.root}; "
                             "give this warehouse namespaces of its own")
        return t

    def set_properties(self, layer: str, ent: Entity | str, properties: dict[str, str]) -> None:
        """Sets table properties (for example a retention note or an owner)."""
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        self.spark.sql(f"ALTER TABLE {self.ensure_table(layer, ent)} SET TBLPROPERTIES ({pairs})")

    def stored_load_ids(self, layer: str, ent: Entity | str) -> list[int]:
        parts = self.spark.sql(f"SHOW PARTITIONS {self.table(layer, ent)}").collect()
        return sorted(int(r[0].split("=", 1)[1]) for r in parts)

    # ------------------------------------------------------------------ reads
    def read(self, layer: str, ent: Entity | str, with_load_id: bool = False) -> DataFrame:
        """The current rows of a table; the load id only on request."""
        df = self.spark.table(self.table(layer, ent))
        return df if with_load_id else df.drop(LOAD_ID)

    def history(self, layer: str | None = None, ent: Entity | str | None = None) -> DataFrame:
        """The load history: ``table_name, load_id, operation, rows_added,
        loaded_at``; one row per load, optionally for one table."""
        try:
            h = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path(layer, ent))
        except AnalysisException as exc:  # no load recorded yet
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            h = self.spark.createDataFrame([], HISTORY_SCHEMA)
        # A replayed load overwrites its own entry: keep the latest per load.
        latest = F.max(F.struct("loaded_at", "operation", "rows_added", "source_load_id"))
        return (h.groupBy("table_name", "load_id").agg(latest.alias("_e"))
                .select("table_name", "load_id", "_e.operation", "_e.rows_added", "_e.loaded_at",
                        "_e.source_load_id"))

    def next_load_id(self, layer: str, ent: Entity | str) -> int:
        ids = self.stored_load_ids(layer, ent)
        h = self.history(layer, ent).agg(F.max("load_id")).first()[0]
        return max(ids + ([h] if h is not None else []) + [0]) + 1

    def record_load(self, layer: str, ent: Entity | str, load_id: int, rows_added: int,
                    operation: str = "append", source_load_id: int | None = None) -> None:
        row = [(self.label(layer, ent), int(load_id), operation, int(rows_added),
                datetime.now(timezone.utc).replace(tzinfo=None), source_load_id)]
        (self.spark.createDataFrame(row, HISTORY_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.history_path(layer, ent)))

    # ------------------------------------------------------------------ loads
    def _insert(self, layer: str, ent: Entity, rows: DataFrame, load_id: int) -> int:
        view = f"_paddock_insert_{uuid.uuid4().hex[:12]}"
        # the rows of a stream's batch belong to a session of its own
        session = rows.sparkSession
        rows.select(*ent.columns).createOrReplaceTempView(view)
        session.sql(f"INSERT INTO {self.table(layer, ent)} PARTITION (`{LOAD_ID}` = {load_id}) "
                    f"SELECT * FROM `{view}`")
        session.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(self.table(layer, ent))
        return (self.spark.table(self.table(layer, ent))
                .where(F.col(LOAD_ID) == load_id).count())

    def append_extract(self, layer: str, ent: Entity | str, extract: DataFrame,
                       snapshot: bool = True) -> tuple[int, int]:
        """Appends the rows of a full cleaned extract that the table lacks.

        Returns ``(load_id, rows_added)``.  The silver snapshot is overwritten
        with the whole extract (even when nothing is added); the gold snapshot
        with the whole table after the load.
        """
        ent = entity(ent) if isinstance(ent, str) else ent
        self.ensure_table(layer, ent)
        load_id = self.next_load_id(layer, ent)
        gen = GENERATED_IDS.get(ent.name) if layer == SILVER else None
        if gen:
            added = self._append_with_ids(layer, ent, gen, extract, load_id, snapshot)
        else:
            added = self._append_plain(layer, ent, extract, load_id, snapshot)
        self.record_load(layer, ent, load_id, added)
        return load_id, added

    def _append_plain(self, layer: str, ent: Entity, extract: DataFrame, load_id: int,
                      snapshot: bool) -> int:
        extract = extract.select(*ent.columns)
        if snapshot and layer == SILVER:
            # The snapshot doubles as the materialised extract: the difference
            # below reads it back instead of recomputing the cleaning.
            path = self.snapshot_path(layer, ent)
            write_snapshot(extract, path)
            extract = self.spark.read.parquet(path)
        stored_loads = self.stored_load_ids(layer, ent)
        index = self._row_index(layer, ent, stored_loads) if self.row_buckets else None
        if not stored_loads:
            new = extract
        elif index:
            new = index.surplus(extract)
        else:
            new = surplus_rows(extract, self.read(layer, ent))
        added = self._insert(layer, ent, new, load_id)
        if index:
            index.put(load_id, self.read(layer, ent, with_load_id=True)
                      .where(F.col(LOAD_ID) == load_id).select(*ent.columns))
        if snapshot and layer == GOLD:
            write_snapshot(self.read(layer, ent), self.snapshot_path(layer, ent), _file_settings(ent))
        return added

    def _row_index(self, layer: str, ent: Entity, stored_loads: list[int]) -> RowIndex:
        """The table's row index, brought up to date with its stored loads."""
        table = ent.table_name(layer)
        index = RowIndex(self.spark, f"`{self.dbs[layer]}`.`_rows_{table}`",
                         f"{self.root}/_rows/{layer}/{table}", self.row_buckets)
        recorded = {row.load_id for row in self.history(layer, ent).select("load_id").collect()}
        index.catch_up(self.read(layer, ent, with_load_id=True), stored_loads, recorded)
        return index

    def _append_with_ids(self, layer: str, ent: Entity, gen: str, extract: DataFrame,
                         load_id: int, snapshot: bool) -> int:
        data_cols = [c for c in ent.columns if c != gen]
        id_type = ent.schema[gen].dataType
        extract = extract.select(*data_cols)

        def insert(rows: DataFrame, start: int) -> int:
            numbered = dense_ids(rows, data_cols, gen, start, self.id_partitions)
            return self._insert(layer, ent, numbered.withColumn(gen, F.col(gen).cast(id_type)), load_id)

        if not self.stored_load_ids(layer, ent):
            # Every extract row is new, and the stored table is itself the snapshot.
            added = insert(extract, 0)
            if snapshot:
                write_snapshot(self.read(layer, ent), self.snapshot_path(layer, ent), _file_settings(ent))
            return added

        stored = self.read(layer, ent, with_load_id=True).where(F.col(LOAD_ID) < load_id)
        extract = stage_frame(extract)
        # Only rows whose first column occurs on both sides are shuffled and compared.
        marked = mark_shared(extract, stored, data_cols[0], "_shared")
        candidates = mark_shared(stored, extract, data_cols[0], "_shared").where("_shared")
        counts = stage_frame(copies_on_both_sides(marked.where("_shared"), candidates, data_cols, gen))
        surplus = (counts.where(F.col("_need") > F.col("_have"))
                   .select(*data_cols, (F.col("_need") - F.col("_have")).alias("_m"),
                           F.lit(0).cast("bigint").alias("_first")))
        new = (marked.where(~F.col("_shared")).select(*data_cols)
               .unionByName(expand_counted(surplus, "_m", "_first", "_copy").select(*data_cols)))
        top = stored.agg(F.max(gen)).first()[0]
        added = insert(new, 0 if top is None else int(top) + 1)
        if snapshot:
            kept = counts.where("_together").select(
                *data_cols, "_lo", F.least("_need", "_have").alias("_take"))
            snap = expand_counted(kept, "_take", "_lo", gen).select(gen, *data_cols)
            scattered = counts.where(~F.col("_together")).select(*data_cols, "_need")
            if not scattered.isEmpty():
                # Copies of one row from several loads, or from an interrupted write.
                snap = snap.unionByName(stored_ids(scattered, stored, data_cols, gen))
            snap = snap.withColumn(gen, F.col(gen).cast(id_type)).select(*ent.columns).unionByName(
                self.read(layer, ent, with_load_id=True).where(F.col(LOAD_ID) == load_id).select(*ent.columns))
            write_snapshot(snap, self.snapshot_path(layer, ent), _file_settings(ent))
        return added

    def _cleaned(self, name: str, raw: DataFrame) -> DataFrame:
        if name != "pit_stops":
            return clean(name, raw)
        if not self._exists(SILVER, "races"):
            raise RuntimeError("load races before pit stops")
        return clean_pit_stops(raw, self.read(SILVER, "races", with_load_id=True))

    def load_silver(self, name: str, raw: DataFrame) -> tuple[int, int]:
        """Cleans a raw extract and appends it to its silver table.  Pit stops
        read the silver races table, so races must be loaded first."""
        return self.append_extract(SILVER, name, self._cleaned(name, raw))

    def load_file(self, name: str, raw_dir: str, fmt: str = "parquet") -> tuple[int, int]:
        """Loads the extract ``<raw_dir>/<name>.<fmt>`` into its silver table.  CSV is
        first cleaned into the shared scratch folder: its text is parsed and converted
        once, and a malformed record stops the load before it touches table or snapshot."""
        raw = read_extract(self.spark, raw_dir, name, fmt)
        if fmt == "csv":
            staged = stage_frame(self._cleaned(name, raw), _file_settings(entity(name)))
            return self.append_extract(SILVER, name, staged)
        return self.load_silver(name, raw)

    def promote(self, name: str, snapshot: bool = True) -> tuple[int, int]:
        """Promotes the silver table unchanged into its gold table: appends the
        silver rows gold lacks (copies counted) and exports the whole gold
        table.

        Silver only grows, so after a complete promotion gold holds exactly
        the silver rows up to the promoted silver load.  A later promotion
        therefore compares only the silver loads since then with the gold
        loads written since then (which also repairs a promotion that stopped
        half-way), instead of both whole tables.  Without a recorded
        promotion the whole tables are compared.  Without ``snapshot`` the
        export is left to the caller.
        """
        ent = entity(name)
        self.ensure_table(SILVER, ent)
        self.ensure_table(GOLD, ent)
        silver_loads = self.stored_load_ids(SILVER, ent)
        covered = max(silver_loads, default=0)
        done = (self.history(GOLD, ent).where(F.col("source_load_id").isNotNull())
                .orderBy(F.col("source_load_id").desc(), F.col("load_id").desc())
                .select("load_id", "source_load_id").limit(1).collect())
        load_id = self.next_load_id(GOLD, ent)
        silver = self.read(SILVER, ent, with_load_id=True).where(F.col(LOAD_ID) <= covered)
        gold = self.read(GOLD, ent, with_load_id=True)
        if done:
            gold_mark, silver_mark = int(done[0].load_id), int(done[0].source_load_id)
            silver = silver.where(F.col(LOAD_ID) > silver_mark)
            gold = gold.where(F.col(LOAD_ID) > gold_mark)
        silver, gold = silver.select(*ent.columns), gold.select(*ent.columns)
        new = surplus_rows(silver, gold) if (done or self.stored_load_ids(GOLD, ent)) else silver
        added = self._insert(GOLD, ent, new, load_id)
        if snapshot:
            write_snapshot(self.read(GOLD, ent), self.snapshot_path(GOLD, ent), _file_settings(ent))
        self.record_load(GOLD, ent, load_id, added, source_load_id=covered)
        return load_id, added

    def append_changes(self, name: str, changes: DataFrame, stream: str, batch_id: int) -> int:
        """Appends a batch of a silver table's change stream (its columns and
        ``load_id``) to the gold table, once, and returns how many rows the batch has there.

        The batch is entered in the load history before its rows are written, so a
        replay finds its partition and adds only what is missing there.  Rows of silver
        loads that a promotion has covered are left out, and a replay after a later
        promotion has nothing to do.  Silver itself is read only where the stream can't
        tell what gold holds: when a new stream finds a gold table with rows, or after a
        promotion that did not finish.  Then a promotion brings gold up to date.
        """
        ent = entity(name)
        own, key = f"stream {stream} ", f"stream {stream} batch {batch_id}"
        loads = self.history(GOLD, ent)
        seen = loads.agg(
            F.max(F.when(F.col("source_load_id").isNotNull(), F.col("load_id"))).alias("promotion"),
            F.max("source_load_id").alias("covered"),
            F.max(F.when(F.col("operation") == key, F.col("load_id"))).alias("load_id"),
            F.coalesce(F.bool_or(F.col("operation").startswith(own)), F.lit(False)).alias("known"),
            F.collect_set("load_id").alias("recorded")).first()
        stored, load_id = self.stored_load_ids(GOLD, ent), seen.load_id
        stopped = not set(stored) <= set(seen.recorded)
        if stopped or (load_id is None and stored and not seen.known):
            self.promote(name, snapshot=False)
            if load_id is None:
                self.record_load(GOLD, ent, self.next_load_id(GOLD, ent), 0, key)
            return 0
        if load_id is None:
            load_id = self.next_load_id(GOLD, ent)
            self.record_load(GOLD, ent, load_id, 0, key)
        elif (seen.promotion or 0) > load_id:
            return 0
        rows = changes.where(F.col("load_id") > (seen.covered or 0)).select(*ent.columns)
        if load_id in stored:
            written = self.read(GOLD, ent, with_load_id=True).where(F.col(LOAD_ID) == load_id)
            rows = surplus_rows(rows, written.select(*ent.columns))
        added = self._insert(GOLD, ent, rows, load_id)
        self.record_load(GOLD, ent, load_id, added, key)
        return added

    def _exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.dbs[layer]}.{entity(name).table_name(layer)}")

    def restore(self, layer: str, name: str, load_id: int, target: str) -> DataFrame:
        """Writes the table as it stood after ``load_id`` to a new catalog
        table ``target`` (a partition filter; the source is untouched)."""
        ent = entity(name)
        self.ensure_table(layer, ent)
        rows = (self.read(layer, ent, with_load_id=True)
                .where(F.col(LOAD_ID) <= load_id).select(*ent.columns))
        loc = f"{self.root}/restored/{target.replace('`', '').replace('.', '/')}"
        rows.write.mode("errorifexists").option("path", loc).saveAsTable(target)
        return self.spark.table(target)

    # -------------------------------------------------------------- full load
    def full_load(self, raw_dir: str, fmt: str = "parquet",
                  on_step: Callable[[str], None] | None = None, parallelism: int = 4,
                  tables: Sequence[str] = RAW_TABLES,
                  promoted: Sequence[str] = GOLD_PROMOTED) -> DataFrame:
        """Loads the raw extracts of ``tables`` into silver (races before pit stops),
        then promotes those in ``promoted`` to gold (each after its silver load).

        Independent tables load concurrently, as separate Spark jobs of one
        session, so small tables do not leave the cluster idle.  ``on_step``
        is called (in the calling thread) with each finished table's label;
        an exception from it stops the run after the loads in flight.
        Returns ``(table_name, row_count)`` per written table.
        """
        for layer in (SILVER, GOLD):
            self.create_namespace(layer)

        def silver_job(name: str) -> None:
            self.load_file(name, raw_dir, fmt)

        written: list[tuple[str, str]] = []
        pool = ThreadPoolExecutor(max_workers=max(1, parallelism))
        try:
            pending = {}
            for name in tables:
                if name != "pit_stops" or "races" not in tables:
                    pending[pool.submit(silver_job, name)] = (SILVER, name)
            while pending:
                done, _ = wait(pending, return_when=FIRST_COMPLETED)
                for fut in done:
                    layer, name = pending.pop(fut)
                    fut.result()
                    written.append((layer, name))
                    if on_step:
                        on_step(self.label(layer, name))
                    if layer == SILVER and name == "races" and "pit_stops" in tables:
                        pending[pool.submit(silver_job, "pit_stops")] = (SILVER, "pit_stops")
                    if layer == SILVER and name in promoted:
                        pending[pool.submit(self.promote, name)] = (GOLD, name)
        finally:
            pool.shutdown(wait=True, cancel_futures=True)
        order = [(SILVER, n) for n in tables] + [(GOLD, n) for n in promoted]
        return self.row_counts([t for t in order if t in written])

    def row_counts(self, tables: Iterable[tuple[str, str]]) -> DataFrame:
        """``(table_name, row_count)`` of the given ``(layer, entity)`` tables,
        computed in one job."""
        parts = [self.read(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(self.label(layer, name)).alias("table_name"), "row_count")
                 for layer, name in tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def copies_on_both_sides(extract: DataFrame, stored: DataFrame, data_cols: list[str],
                         id_col: str) -> DataFrame:
    """One row per distinct row of the extract: ``_need`` (its copies there), ``_have``
    (copies stored), ``_lo`` (their smallest id) and ``_together`` (whether their ids
    are consecutive; NULL without stored copies).

    Copies are combined on the map side before the one shuffle.
    """
    tagged = (extract.select(*data_cols, F.lit(None).cast("bigint").alias(id_col))
              .unionByName(stored.select(*data_cols, F.col(id_col).cast("bigint"))))
    return (tagged.groupBy(*data_cols).agg(
        F.count_if(F.col(id_col).isNull()).alias("_need"), F.count(id_col).alias("_have"),
        F.min(id_col).alias("_lo"),
        (F.max(id_col) - F.min(id_col) + 1 == F.count(id_col)).alias("_together"))
        .where(F.col("_need") > 0))


def stored_ids(need: DataFrame, stored: DataFrame, data_cols: list[str], id_col: str) -> DataFrame:
    """The first ``_need`` stored copies, by id, of each distinct row in ``need``.

    Copies of one row added by one load hold consecutive ids, so the stored
    copies form a few runs per distinct row (at most one per load).  Runs are
    walked in id order and cut to the count needed, then expanded.  No group is
    ever collected: a row repeated a billion times is a handful of runs.
    """
    rows = stored.join(need, null_safe_join_condition(stored, need, data_cols)).select(
        *[stored[c] for c in [*data_cols, LOAD_ID, id_col]], "_need")
    keys = [*data_cols, LOAD_ID]
    grouped = rows.groupBy(*keys, "_need").agg(
        F.min(id_col).alias("_lo"), F.max(id_col).alias("_hi"), F.count(F.lit(1)).alias("_len"))
    together = F.col("_hi") - F.col("_lo") + 1 == F.col("_len")
    # Runs broken by an interrupted write fall back to one run per stored row.
    broken = grouped.where(~together).select(*keys)
    singles = (rows.join(broken, null_safe_join_condition(rows, broken, keys), "left_semi")
               .select(*keys, "_need", F.col(id_col).alias("_lo"), F.lit(1).cast("bigint").alias("_len")))
    runs = grouped.where(together).select(*keys, "_need", "_lo", "_len").unionByName(singles)

    earlier = Window.partitionBy(*data_cols).orderBy("_lo").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_len").over(earlier), F.lit(0))
    cut = (runs.withColumn("_take", F.least(F.col("_len"), F.col("_need") - before))
           .where(F.col("_take") > 0)
           .select(*data_cols, F.col("_lo").cast("bigint").alias("_lo"), "_take"))
    return expand_counted(cut, "_take", "_lo", id_col).select(id_col, *data_cols)
