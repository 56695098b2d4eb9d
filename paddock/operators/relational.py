"""Generic relational operators: projections, filters, joins, aggregates,
top-k and set differences.

Each is a thin, documented composition of built-in DataFrame operations, so
Catalyst sees the whole plan: filters reach the Parquet scan, projections
prune columns, aggregates run partially on the map side, and sort-with-limit
becomes a per-partition top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# ---------------------------------------------------------------- projection
def project_columns(df: DataFrame, exprs: Sequence[str | Column]) -> DataFrame:
    """Selects expressions; strings are SQL expressions (``"d.*"``,
    ``"a AS b"``)."""
    return df.select(*[F.expr(e) if isinstance(e, str) else e for e in exprs])


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Renames one column in place, keeping column order."""
    return df.withColumnsRenamed({old: new})


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expands a struct column into top-level columns in its place."""
    out = []
    for c in df.columns:
        out.append(F.col(f"`{c}`.*") if c == struct_col else F.col(f"`{c}`"))
    return df.select(*out)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keeps rows whose column equals a literal (pushed into Parquet scans)."""
    return df.where(F.col(column) == F.lit(value))


# --------------------------------------------------------------------- joins
def null_safe_join_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """``left.c <=> right.c`` for every column: NULL matches NULL.  Spark
    still plans it as an equi-join on those keys."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def left_lookup_join(fact: DataFrame, dim: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Adds dimension attributes to a fact, keeping unmatched fact rows.  The
    dimension should hold one row per key, or fact rows multiply."""
    return fact.join(dim.select(key, *cols), key, "left")


def inner_dimension_join(agg: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Labels (aggregated) rows with dimension attributes; unmatched rows
    drop out."""
    return agg.join(dim, key, "inner")


def bridge_join_chain(top: DataFrame, bridge: DataFrame, fact: DataFrame,
                      top_key: str, bridge_key: str) -> DataFrame:
    """Restricts ``fact`` to the rows reached from ``top`` through ``bridge``:
    ``top`` joins ``bridge`` on ``top_key``, the distinct ``bridge_key``s
    found join ``fact``.  The bridge keys are made distinct first so that a
    repeated bridge row cannot multiply fact rows."""
    keys = bridge.join(top.select(top_key), top_key, "left_semi").select(bridge_key).distinct()
    return fact.join(keys, bridge_key, "left_semi")


# ---------------------------------------------------------------- aggregates
def group_count(df: DataFrame, key: str | Sequence[str], name: str = "count",
                count_col: str | None = None) -> DataFrame:
    """``COUNT(count_col)`` per key (default: the key itself), so rows whose
    counted column is NULL count 0."""
    keys = [key] if isinstance(key, str) else list(key)
    counted = count_col or keys[0]
    return df.groupBy(*keys).agg(F.count(F.col(counted)).alias(name))


def group_min(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Minimum of a column per composite key; NULLs are ignored."""
    return df.groupBy(*keys).agg(F.min(column).alias(name or f"min_{column}"))


def group_distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of the columns (``GROUP BY`` without
    aggregates)."""
    return df.select(*cols).distinct()


# -------------------------------------------------------------------- top-k
def top_k_by_aggregate(df: DataFrame, measure: str, keys: Sequence[str], k: int = 1,
                       descending: bool = True) -> DataFrame:
    """The first ``k`` rows by ``measure`` (descending by default), ties by
    ascending ``keys``.  Planned as a per-partition top-k followed by a merge
    of ``k`` rows per partition, never a global sort."""
    m = F.col(measure)
    order = [m.desc_nulls_last() if descending else m.asc_nulls_last()]
    order += [F.col(k_).asc_nulls_last() for k_ in keys]
    return df.orderBy(*order).limit(k)


def limit_preview(df: DataFrame, order: Sequence[str | Column], n: int = 10) -> DataFrame:
    """A repeatable preview: the first ``n`` rows in the given order (NULLs
    first for column names)."""
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    return df.orderBy(*cols).limit(n)


# ---------------------------------------------------------- set differences
def except_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiset difference on whole rows: a row with ``m`` copies in ``a``
    and ``n`` in ``b`` appears ``max(m - n, 0)`` times; NULL equals NULL."""
    return a.exceptAll(b.select(*a.columns))


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that occur nowhere in ``b``; NULL equals NULL."""
    return a.subtract(b.select(*a.columns))


def signed_difference(a: DataFrame, b: DataFrame, count_col: str = "_m") -> DataFrame:
    """The multiset difference ``a - b`` in counted form: one row per
    distinct row of ``a`` with its surplus copies in ``count_col`` (> 0).

    One aggregation over the union of both sides, with partial aggregation
    before the shuffle, so repeated rows are combined where they are read.
    """
    cols = a.columns
    signed = (a.select(*cols, F.lit(1).cast("bigint").alias("_w"))
              .unionByName(b.select(*cols, F.lit(-1).cast("bigint").alias("_w"))))
    return (signed.groupBy(*cols).agg(F.sum("_w").alias(count_col))
            .where(F.col(count_col) > 0))


def mark_shared(df: DataFrame, other: DataFrame, column: str, name: str) -> DataFrame:
    """Adds the boolean ``name``: false only if ``other`` has no row with the same value
    in ``column`` (NULL equals NULL).

    ``other`` is summed up in one bit for each of 2**24 hashes, 64 to a row, so what is
    broadcast stays under some MB for any number of values.  Values whose hashes are
    equal count as shared.
    """
    slot = F.xxhash64(column).bitwiseAND(F.lit((1 << 24) - 1))
    word, bit = F.shiftright("_slot", 6), F.col("_slot").bitwiseAND(F.lit(63)).cast("int")
    seen = (other.select(slot.alias("_slot")).groupBy(word.alias("_word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits")))
    return (df.withColumn("_slot", slot).join(F.broadcast(seen), word == F.col("_word"), "left")
            .select(*df.columns, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)).alias(name)))
