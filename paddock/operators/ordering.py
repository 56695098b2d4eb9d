"""Global orderings at scale: running offsets and dense row ids.

A global ``row_number()`` window runs in a single task.  These operators get
the same numbers with the work spread over the cluster:

1. the rows are range-partitioned and sorted by the ordering, and each gets its
   place within its partition, or the sum of the weights before it there;
2. that frame is stored as Parquet (range bounds are sampled, so it must not be
   recomputed), and the per-partition totals -- one row per partition, a
   bound known before the job runs -- are turned into partition offsets and
   broadcast.

Rows counted together are expanded back into their copies with consecutive ids;
rows with more than a few copies are cut into chunks spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paddock.operators.relational import signed_difference
from paddock.sources.storage import stage_frame

# Rows with at most this many copies are expanded where they are, so a task
# emits at most this factor more rows than it holds.  Rows with more copies
# are cut into chunks of EXPAND_CHUNK copies spread round-robin over tasks.
EXPAND_INLINE = 16
EXPAND_CHUNK = 1 << 16


def _order_exprs(order_cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_cols]


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _prefix_scan(weight_col: str, out_col: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = 0
        for batch in batches:
            w = batch.column(batch.schema.get_field_index(weight_col))
            w = pc.fill_null(w.cast(pa.int64()), 0)
            inclusive = pc.cumulative_sum(w)
            local = pc.add(pc.subtract(inclusive, w), pa.scalar(running, pa.int64()))
            if len(batch):
                running += pc.sum(w).as_py() or 0
            yield batch.append_column(out_col, local)
    return scan


def with_running_offset(df: DataFrame, order_cols: Sequence[str | Column], weight_col: str,
                        out_col: str = "_offset", num_partitions: int | None = None) -> DataFrame:
    """Adds ``out_col``: the sum of ``weight_col`` over all rows before this
    one in the global order (ascending, NULLs first).  Rows that tie on the
    ordering are ordered arbitrarily among themselves, so callers pass a
    unique ordering (or identical rows, whose relative order does not matter).

    The result is stored and so deterministic once returned.
    """
    n = _num_partitions(df, num_partitions)
    order = _order_exprs(order_cols)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    schema = StructType(ranged.schema.fields + [StructField("_local", LongType(), False)])
    local = stage_frame(ranged.mapInArrow(_prefix_scan(weight_col, "_local"), schema))

    totals = local.groupBy("_pid").agg(F.sum(weight_col).alias("_total"))
    # One row per partition: the window below runs on at most ``n`` rows.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(before), F.lit(0))
                            .cast("bigint").alias("_base"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, (F.col("_base") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_base", "_local"))


def expand_counted(df: DataFrame, count_col: str, start_col: str, id_col: str,
                   chunk: int = EXPAND_CHUNK, inline_max: int = EXPAND_INLINE) -> DataFrame:
    """Turns each row holding ``count_col`` copies into that many rows with
    ids ``start, start+1, ...``.  The count and start columns are dropped.

    Rows with up to ``inline_max`` copies are expanded where they are.  Rows
    with more are first cut into chunks of at most ``chunk`` copies; only
    those chunk descriptors are shuffled, round-robin, and expanded there.
    So no task emits much more than its share, however the copies are spread
    over the ordering.
    """
    m, s = F.col(count_col), F.col(start_col)
    rest = [c for c in df.columns if c not in (count_col, start_col)]

    small = (df.where(m <= inline_max)
             .select(*rest, F.explode(F.sequence(F.lit(0).cast("bigint"), m - 1)).alias("_k"),
                     s.alias("_s"))
             .select(*rest, (F.col("_s") + F.col("_k")).alias(id_col)))

    n_chunks = F.ceil(m / F.lit(chunk)).cast("bigint")
    chunks = (df.where(m > inline_max)
              .select(*rest, m.alias("_m"), s.alias("_s"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias("_c")))
    chunks = chunks.repartition(_num_partitions(df, None))
    lo = F.col("_c") * F.lit(chunk)
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_m") - lo)
    big = (chunks.select(*rest, (F.col("_s") + lo).alias("_s"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), size - 1)).alias("_k"))
           .select(*rest, (F.col("_s") + F.col("_k")).alias(id_col)))
    return small.unionByName(big)


def dense_ids(df: DataFrame, order_cols: Sequence[str], id_col: str, start: int = 0,
              num_partitions: int | None = None) -> DataFrame:
    """Numbers the rows of ``df`` ``start, start+1, ...`` without gaps, in
    ascending order of ``order_cols`` (NULLs first).  Identical rows take
    consecutive ids.  The ids do not depend on file order or partitioning as
    long as ``order_cols`` cover every column.

    The rows are shuffled once.  Copies of a row may go to several partitions, by
    the task they come from, so a row that fills much of a table burdens no task.

    Returns ``df``'s columns plus ``id_col`` (BIGINT) first.
    """
    order = _order_exprs(order_cols)
    ranged = (df.withColumn("_source", F.spark_partition_id())
              .repartitionByRange(_num_partitions(df, num_partitions), *order, F.col("_source"))
              .sortWithinPartitions(*order).drop("_source"))
    # the partition in the upper 31 bits, the row's place in it in the lower 33
    placed = stage_frame(ranged.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base")))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(offsets), part == F.col("_part"))
            .select((F.lit(start) + F.col("_base") + place).cast("bigint").alias(id_col), *df.columns))


def surplus_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """The multiset difference ``a - b`` of whole rows, as ``exceptAll`` gives it,
    but with the surplus copies of a row spread over tasks."""
    surplus = signed_difference(a, b.select(*a.columns), "_m").withColumn(
        "_first", F.lit(0).cast("bigint"))
    return expand_counted(surplus, "_m", "_first", "_copy").select(*a.columns)
