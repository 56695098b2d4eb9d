"""Version history of a dimension: one row per key and distinct state.

The log only grows.  A load appends a version for each key whose row differs
from its latest version; the end of a version follows from the start of the next
one.  Running a load again therefore adds nothing, also after it stopped half-way.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType


def _log_schema(rows: StructType) -> StructType:
    return StructType([*rows.fields, StructField("version", IntegerType()),
                       StructField("valid_from_load", LongType())])


def read_log(spark: SparkSession, path: str, rows: StructType) -> DataFrame:
    """The stored versions, empty before the first load."""
    try:
        return spark.read.schema(_log_schema(rows)).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _log_schema(rows))


def record_versions(extract: DataFrame, path: str, key: str, load_id: int) -> None:
    """Appends the rows of a full extract that differ from the latest version of
    their key (NULL equals NULL).  Keys that the extract lacks keep their version;
    of several rows for one key the largest counts."""
    data = [c for c in extract.columns if c != key]
    new = extract.groupBy(key).agg(F.max(F.struct(*data)).alias("_new"))
    old = (read_log(extract.sparkSession, path, extract.schema).groupBy(key)
           .agg(F.max_by(F.struct(*data), "version").alias("_old"),
                F.max("version").alias("_version")))
    changed = new.join(old, key, "left").where(
        F.col("_version").isNull() | ~F.col("_new").eqNullSafe(F.col("_old")))
    (changed.select(key, "_new.*", (F.coalesce("_version", F.lit(0)) + 1).alias("version"),
                    F.lit(load_id).cast("bigint").alias("valid_from_load"))
     .select(*extract.columns, "version", "valid_from_load")
     .write.mode("append").parquet(path))


def version_history(log: DataFrame, key: str) -> DataFrame:
    """The log with ``valid_to_load`` (NULL for the last version) and ``is_current``."""
    following = F.lead("valid_from_load").over(Window.partitionBy(key).orderBy("version"))
    return (log.withColumn("valid_to_load", following - 1)
            .withColumn("is_current", F.col("valid_to_load").isNull()))
