"""What a new delivery changes, before it is loaded."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_extract(previous: DataFrame, new: DataFrame) -> DataFrame:
    """(id, change, changed_columns) of every id whose row differs between two
    deliveries of one table, whose first column is the id.

    ``change`` is added, removed or changed; ``changed_columns`` lists the columns that
    differ, in table order, and is empty for the first two.  NULL equals NULL.  Of
    several rows with one id the largest counts, and a column that only one delivery
    has is NULL in the other.  Both deliveries are grouped in a single shuffle, before
    which copies of a row are merged.
    """
    key = previous.columns[0]
    both = (previous.withColumn("_new", F.lit(False))
            .unionByName(new.withColumn("_new", F.lit(True)), allowMissingColumns=True))
    data = [c for c in both.columns if c not in (key, "_new")]
    row = F.struct(*data)
    rows = both.groupBy(F.col(key).cast("bigint").alias("id")).agg(
        F.max(F.when(~F.col("_new"), row)).alias("old"), F.max(F.when(F.col("_new"), row)).alias("now"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col("old")[c].eqNullSafe(F.col("now")[c]), F.lit(c)) for c in data]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("now").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return (rows.select("id", change.alias("change"),
                        F.when(F.col("old").isNull() | F.col("now").isNull(),
                               F.array().cast("array<string>")).otherwise(differing)
                        .alias("changed_columns"))
            .where("change is not null"))


def compare_extracts(previous: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`compare_extract` of every table that both deliveries hold, by ``table_name``."""
    return reduce(DataFrame.unionByName, [
        compare_extract(previous[name], new[name])
        .select(F.lit(name).alias("table_name"), "id", "change", "changed_columns")
        for name in previous if name in new])
