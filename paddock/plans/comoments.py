"""Correlations of all pairs of columns from one matrix of co-moments per partition.

Numbers of a batch are centred before they are multiplied, and matrices are merged by
the means' distances, so large values with small differences keep their precision.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SCHEMA = ("a int, b int, n bigint, odd boolean, mean_a double, mean_b double, square_a double, "
           "square_b double, product double, low_a double, low_b double, high_a double, high_b double")


class _Moments:
    """Square matrices whose entry (a, b) describes column a over the rows in which both
    columns are present: their number, a's mean, squared deviations, smallest and
    largest value, the products of both deviations, and whether a NaN or infinity occurs."""

    def __init__(self, values: np.ndarray, present: np.ndarray):
        finite = np.isfinite(values)
        odd = (present & ~finite).astype(np.float64)
        self.odd = odd.T @ present > 0
        self.odd |= self.odd.T
        held = present & finite
        some = held.astype(np.float64)
        clean = np.where(held, values, 0.0)
        shift = clean.sum(axis=0) / np.maximum(some.sum(axis=0), 1)
        centred = np.where(held, clean - shift, 0.0)
        self.n = some.T @ some
        rows = np.maximum(self.n, 1)
        total = centred.T @ some
        self.mean = np.where(self.n > 0, shift[:, None] + total / rows, 0.0)
        self.square = np.maximum((centred ** 2).T @ some - total ** 2 / rows, 0.0)
        self.product = centred.T @ centred - total * total.T / rows
        low, high = np.where(held, values, np.inf), np.where(held, values, -np.inf)
        self.low = np.repeat(low.min(axis=0)[:, None], values.shape[1], axis=1)
        self.high = np.repeat(high.max(axis=0)[:, None], values.shape[1], axis=1)
        for b in np.flatnonzero(~held.all(axis=0)):
            self.low[:, b] = low[held[:, b]].min(axis=0, initial=np.inf)
            self.high[:, b] = high[held[:, b]].max(axis=0, initial=-np.inf)

    def add(self, other: _Moments) -> None:
        rows = np.maximum(self.n + other.n, 1)
        apart, weight = other.mean - self.mean, self.n * other.n / rows
        self.square += other.square + apart ** 2 * weight
        self.product += other.product + apart * apart.T * weight
        self.mean = (self.mean * self.n + other.mean * other.n) / rows
        self.n += other.n
        self.odd |= other.odd
        self.low, self.high = np.minimum(self.low, other.low), np.maximum(self.high, other.high)

    def pairs(self) -> pa.RecordBatch:
        a, b = np.triu_indices(len(self.n), 1)
        both = [m[i] for m in (self.mean, self.square) for i in ((a, b), (b, a))]
        ends = [m[i] for m in (self.low, self.high) for i in ((a, b), (b, a))]
        columns = [a.astype(np.int32), b.astype(np.int32), self.n[a, b].astype(np.int64), self.odd[a, b],
                   *both, self.product[a, b], *ends]
        return pa.record_batch([pa.array(c) for c in columns],
                               names=[field.split()[0] for field in _SCHEMA.split(", ")])


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_a, column_b, correlation) of every pair of the numeric columns, in their
    order: Pearson's coefficient over the rows where both are present.  It is NULL below
    two such rows, if either column is constant over them, and if a NaN or infinity
    occurs."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = None
        for batch in batches:
            if batch.num_rows:
                present = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
                values = np.column_stack([c.fill_null(0.0).to_numpy() for c in batch.columns])
                part = _Moments(values, present)
                if whole is None:
                    whole = part
                else:
                    whole.add(part)
        if whole is not None:
            yield whole.pairs()

    parts = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(columns)])
    pair = Window.partitionBy("a", "b")
    rows = F.sum("n").over(pair)

    def off(side: str):
        """The distance of a partition's mean from the mean of all."""
        return F.col(f"mean_{side}") - F.try_divide(F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair), rows)

    n, a, b = F.col("n"), F.col("off_a"), F.col("off_b")
    merged = (parts.mapInArrow(moments, _SCHEMA).withColumns({"off_a": off("a"), "off_b": off("b")})
              .groupBy("a", "b").agg(
                  F.sum(F.col("product") + n * a * b).alias("product"),
                  F.sum(F.col("square_a") + n * a * a).alias("square_a"),
                  F.sum(F.col("square_b") + n * b * b).alias("square_b"),
                  (~F.max("odd") & (F.min("low_a") < F.max("high_a"))
                   & (F.min("low_b") < F.max("high_b"))).alias("defined")))
    r = F.try_divide(F.col("product"), F.sqrt("square_a") * F.sqrt("square_b"))
    names = F.array(*[F.lit(c) for c in columns])
    places = df.sparkSession.range(len(columns)).select(F.col("id").cast("int").alias("a"))
    every = places.select("a", F.explode(F.sequence(F.col("a") + 1, F.lit(len(columns)))).alias("b")).where(
        F.col("b") < len(columns))
    return (every.join(merged, ["a", "b"], "left")
            .select(F.get(names, F.col("a")).alias("column_a"), F.get(names, F.col("b")).alias("column_b"),
                    F.when(F.col("defined") & ~F.isnan(r), r).alias("correlation")))
