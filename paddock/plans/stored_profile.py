"""Column statistics of a growing raw folder, kept in storage.

What is stored per file and column can be merged: counts, sums, extremes, and sketches of
the distinct values and of the distribution.  A new file is read once; the statistics of
all files together are then worked out from what is stored, whose size follows the number
of files and columns and not the number of rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.profiling import NUMERIC, column_kinds, union_all
from paddock.sources.files import list_table_entries

#: Relative standard error of distinct counts: about 1.04 / sqrt(2 ** HLL_LG_K), 0.8 %.
HLL_LG_K = 14
#: Size of the quantile sketches; the rank error is below half a percent.
KLL_K = 800


def file_states(table: str, file: str, df: DataFrame) -> DataFrame:
    """One row per column of a file with all that later files can be merged with."""
    states = []
    for _, name, kind in column_kinds(df):
        cell = F.col(f"`{name}`")
        number = cell.cast("double") + F.lit(0.0) if kind in NUMERIC else F.lit(None).cast("double")
        day = cell if kind == "date" else F.lit(None).cast("date")
        length = F.char_length(cell) if kind == "string" else F.lit(None).cast("int")
        # the sketch skips empty text, so text gets a first character
        value = cell if kind in ("int", "bigint") else F.concat(
            F.lit("."), (number if kind == "double" else cell).cast("string"))
        states.append(F.struct(
            F.lit(name).alias("column_name"), F.count("*").alias("row_count"), F.count(cell).alias("present"),
            F.hll_sketch_agg(value, HLL_LG_K).alias("values"), F.kll_sketch_agg_double(number, KLL_K).alias("ranks"),
            F.min(number).alias("num_min"), F.max(number).alias("num_max"), F.avg(number).alias("mean"),
            (F.var_pop(number) * F.count(number)).alias("squares"), F.min(day).alias("date_min"),
            F.max(day).alias("date_max"), F.min(length).alias("min_length"), F.max(length).alias("max_length")))
    return df.agg(F.array(*states).alias("states")).select(
        F.lit(table).alias("table_name"), F.lit(file).alias("file"), F.inline("states"))


def merged_statistics(states: DataFrame) -> DataFrame:
    """Statistics per table and column over all files in ``states``."""
    column = Window.partitionBy("table_name", "column_name")
    weight = F.when(F.col("mean").isNotNull(), F.col("present"))
    # a file's squares are taken about its own mean; they move to the common one
    about = (states.dropDuplicates(["table_name", "column_name", "file"])
             .withColumn("centre", F.try_divide(F.sum(weight * F.col("mean")).over(column), F.sum(weight).over(column)))
             .withColumn("moved", F.col("squares") + F.col("present") * F.pow(F.col("mean") - F.col("centre"), 2)))

    def quantile(fraction: float) -> Column:
        ranks = F.when(F.kll_sketch_get_n_double("ranks") > 0, F.col("ranks"))
        return F.kll_sketch_get_quantile_double(ranks, F.lit(fraction))

    merged = about.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("present").alias("present"),
        F.hll_sketch_estimate(F.hll_union_agg("values")).alias("distinct_count"),
        F.kll_merge_agg_double("ranks", KLL_K).alias("ranks"),
        F.min("num_min").alias("num_min"), F.max("num_max").alias("num_max"), F.first("centre").alias("mean"),
        F.sum("moved").alias("squares"), F.min("date_min").alias("date_min"), F.max("date_max").alias("date_max"),
        F.min("min_length").alias("min_length"), F.max("max_length").alias("max_length"))
    return merged.select(
        "table_name", "column_name", "row_count", (F.col("row_count") - F.col("present")).alias("missing"),
        "distinct_count", "num_min", "num_max", "mean",
        F.when(F.col("present") > 1, F.sqrt(F.col("squares") / (F.col("present") - 1))).alias("stddev"),
        quantile(0.25).alias("p25"), quantile(0.5).alias("p50"), quantile(0.75).alias("p75"),
        "date_min", "date_max", "min_length", "max_length")


def update_profile(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Brings the statistics in ``store`` up to date with the Parquet files of ``folder``
    and returns them for all files together.

    A file's table is its name before the first dot.  Files that the store knows by name
    are not read again, also if they are delivered anew, so a changed file needs a new
    name.  An update that stopped is repaired by the next one.
    """
    try:
        known = {row.file for row in spark.read.parquet(store).select("file").distinct().collect()}
    except AnalysisException as exc:  # nothing stored yet
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        known = set()
    new = [file_states(table, path.rsplit("/", 1)[-1], spark.read.parquet(path))
           for table, path in list_table_entries(spark, folder) if path.rsplit("/", 1)[-1] not in known]
    if new:
        union_all(new).coalesce(1).write.mode("append").parquet(store)
    return merged_statistics(spark.read.parquet(store))
