"""Per-group ranking operators that stay balanced when one group is huge.

A window partitioned by the group sorts the whole group in one task.  These
operators avoid that: top-k ranks first within salted sub-groups and then
among at most ``k * buckets`` survivors per group; exact quantiles walk a
globally ordered, counted frame (see :mod:`paddock.operators.ordering`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ordering import with_running_offset

#: Rows that one task groups and sorts several times over.
TASK_ROWS = 500_000


def spread_groups(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Hashes the rows by ``keys`` over so many partitions that each holds about
    ``rows`` rows (default ``TASK_ROWS``).

    Several groupings and windows by these keys and others can then follow in one
    task, whose memory does not grow with the table.  Every group should be small.
    The rows are counted first, which for a file needs its metadata only.
    """
    wanted = -(-df.count() // (rows or TASK_ROWS))
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, wanted), *keys)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    salt: Column, buckets: int | None = None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order`` (which must be a
    total order within a group), with their 1-based rank.

    Rows are first ranked within ``(group, pmod(hash(salt), buckets))``, so a
    group with billions of rows is spread over ``buckets`` tasks (default:
    the session's shuffle partitions, at least 64); only the ``k`` best of
    each bucket meet in the final per-group ranking.
    """
    if buckets is None:
        buckets = max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    bucket = F.pmod(F.xxhash64(salt), F.lit(buckets))
    pre = df.withColumn("_bucket", bucket)
    w1 = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = pre.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(w2).cast("int"))
            .where(F.col(rank_col) <= k).drop("_bucket", "_r"))


def exact_quantiles(counted: DataFrame, group_cols: Sequence[str], value_col: str,
                    count_col: str, quantiles: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact continuous quantiles per group from value counts.

    ``counted`` holds one row per (group, value) with the number of copies.
    For fraction q over a group's n sorted values the result sits at position
    q*(n-1) counted from 0, interpolating linearly between neighbours.  The
    values are walked in one global order with running offsets, so no group is
    ever gathered in one place.
    """
    ordered = with_running_offset(counted, [*group_cols, value_col], count_col, "_off")
    stats = ordered.groupBy(*group_cols).agg(F.min("_off").alias("_g0"),
                                             F.sum(count_col).alias("_n"))
    # One row per group (per profiled column): a bound fixed by the schemas.
    j = ordered.join(F.broadcast(stats), list(group_cols))
    first = F.col("_off") - F.col("_g0")
    last = first + F.col(count_col) - 1
    pos = {q: F.lit(q) * (F.col("_n") - 1) for q in quantiles}
    lo = {q: F.floor(pos[q]) for q in quantiles}
    hi = {q: F.ceil(pos[q]) for q in quantiles}

    def covers(rank: Column) -> Column:
        return (first <= rank) & (rank <= last)

    keep = None
    for q in quantiles:
        c = covers(lo[q]) | covers(hi[q])
        keep = c if keep is None else keep | c
    v = F.col(value_col).cast("double")
    aggs = []
    for q, name in zip(quantiles, names):
        v_lo = F.max(F.when(covers(lo[q]), v))
        v_hi = F.max(F.when(covers(hi[q]), v))
        frac = F.max(pos[q] - lo[q])
        aggs += [v_lo.alias(f"_{name}_lo"), v_hi.alias(f"_{name}_hi"), frac.alias(f"_{name}_f")]
    picked = j.where(keep).groupBy(*group_cols).agg(*aggs)
    out = [F.col(c) for c in group_cols]
    for name in names:
        a, b, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out.append((a + f * (b - a)).alias(name))
    return picked.select(*out)
