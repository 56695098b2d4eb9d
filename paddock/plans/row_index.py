"""Which rows a warehouse table holds, and how often, without reading the table.

Every load adds the keys of its new rows to an index, one partition per load.  A key is
a 128-bit fingerprint of all columns.  The index is kept in buckets by key, so comparing
an extract with everything stored shuffles the extract only: Spark joins each bucket where
it lies, and the rows of the table are not read at all.
"""

from __future__ import annotations

from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.ordering import expand_counted

_LOAD = "_load_id"


def row_key(columns: list[str]) -> Column:
    """The fingerprint of a row: equal for rows that are equal, NULL beside NULL."""
    cells = [part for name in columns for part in (F.col(f"`{name}`"), F.isnull(f"`{name}`"))]
    return F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(seed), *cells)), 16, "0") for seed in (1, 2)))


class RowIndex:
    """The index ``name`` (a catalog table) at ``location``, in ``buckets`` parts.

    A bucket is joined by one task; size them so that the keys of one, 40 bytes each,
    fit it comfortably.  An index keeps the number of buckets it was made with.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, buckets: int):
        self.spark, self.name = spark, name
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (row_key STRING, copies BIGINT, {_LOAD} BIGINT) USING parquet "
                  f"PARTITIONED BY ({_LOAD}) CLUSTERED BY (row_key) INTO {buckets} BUCKETS LOCATION '{location}'")
        try:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        except Py4JJavaError as exc:  # nothing written yet: the folder is absent
            if "FileNotFoundException" not in str(exc):
                raise
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Num Buckets'")
        self.buckets = int(described.first().data_type)

    def loads(self) -> set[int]:
        """The loads whose rows are in the index."""
        return {int(row[0].split("=", 1)[1]) for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}

    def put(self, load_id: int, rows: DataFrame) -> None:
        """Enters the rows that a load stored; entering a load again replaces its entry."""
        keys = (rows.groupBy(row_key(rows.columns).alias("row_key")).agg(F.count("*").alias("copies"))
                .repartition(self.buckets, "row_key"))
        keys.createOrReplaceTempView("_paddock_row_keys")
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({_LOAD} = {load_id}) "
                       "SELECT row_key, copies FROM _paddock_row_keys")
        self.spark.catalog.dropTempView("_paddock_row_keys")

    def catch_up(self, table: DataFrame, stored: Collection[int], recorded: Collection[int]) -> None:
        """Enters the loads in ``stored`` that the index lacks, from ``table`` (with its
        load ids).  The newest entry is made anew unless its load was ``recorded`` as
        complete, since its writer may have stopped half-way."""
        known = self.loads()
        unsure = {max(known)} - set(recorded) if known else set()
        for load_id in sorted(set(stored) - known | unsure):
            self.put(load_id, table.where(F.col(_LOAD) == load_id).drop(_LOAD))

    def surplus(self, extract: DataFrame) -> DataFrame:
        """The rows of ``extract`` that no load has stored yet, copies counted, as
        ``exceptAll`` against the whole table gives them."""
        columns = extract.columns
        wanted = (extract.groupBy(row_key(columns).alias("row_key"), *[F.col(f"`{name}`") for name in columns])
                  .agg(F.count("*").alias("_wanted")).repartition(self.buckets, "row_key"))
        stored = self.spark.table(self.name).groupBy("row_key").agg(F.sum("copies").alias("_stored"))
        missing = F.col("_wanted") - F.coalesce("_stored", F.lit(0))
        new = (wanted.join(stored.hint("merge"), "row_key", "left").where(missing > 0)
               .select(*[F.col(f"`{name}`") for name in columns], missing.alias("_m"),
                       F.lit(0).cast("bigint").alias("_first")))
        return expand_counted(new, "_m", "_first", "_copy").select(*[F.col(f"`{name}`") for name in columns])
