"""Correlations from merged matrices against pandas, on columns with gaps."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from paddock.plans.comoments import correlations


def test_wide_table_with_gaps_equals_pandas(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(700, 1))
    data = pd.DataFrame(1e6 + base * rng.normal(size=40) + rng.normal(size=(700, 40)),
                        columns=[f"c{i}" for i in range(40)])
    data = data.mask(rng.random(data.shape) < 0.2)
    data["same"], data["empty"] = 0.1, np.nan
    rows = [tuple(None if math.isnan(v) else v for v in r) for r in data.itertuples(index=False)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in data.columns)).repartition(7)
    expected = data.corr(min_periods=2)
    got = correlations(df, df.columns).collect()
    assert len(got) == 42 * 41 // 2
    for r in got:
        if {r.column_a, r.column_b} & {"same", "empty"}:
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(expected.loc[r.column_a, r.column_b], abs=1e-8)


def test_undefined_correlations(spark):
    rows = [(1.0, 1, None, 5.0), (2.0, 2, 7.0, math.nan), (3.0, 3, 7.0, 1.0), (None, 9, 8.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b int, d double, e double")
    out = {(r.column_a, r.column_b): r.correlation for r in correlations(df, df.columns).collect()}
    # over the rows that a and d share, d is constant; e holds a NaN
    assert out.pop(("a", "b")) == pytest.approx(1.0)
    assert out.pop(("b", "d")) == pytest.approx(0.9912407)
    assert set(out.values()) == {None} and len(out) == 4
    assert {r.correlation for r in correlations(df.limit(0), df.columns).collect()} == {None}
