"""Profiles against brute-force Python computations on small tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paddock import jobs
from paddock.plans.entities import RAW_TABLES


def _columns(folder):
    """{table: (schema types, {column: [values]})} read with Arrow."""
    out = {}
    for t in RAW_TABLES:
        tbl = pq.read_table(f"{folder}/{t}.parquet")
        types = {f.name: str(f.type) for f in tbl.schema}
        out[t] = (types, {c: tbl.column(c).to_pylist() for c in tbl.column_names})
    return out


def _kind(arrow_type: str) -> str:
    return {"int64": "bigint", "int32": "int", "double": "double", "string": "string",
            "large_string": "string", "date32[day]": "date"}[arrow_type]


def _quantile(sorted_vals, q):
    pos = q * (len(sorted_vals) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return sorted_vals[lo] + (pos - lo) * (sorted_vals[hi] - sorted_vals[lo])


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def raw_columns(folder):
    return _columns(folder)


def test_overview(spark, folder, raw_columns):
    got = {(r.table_name, r.column_name): (r.position, r.data_type, r.row_count, r.non_null,
                                           r.missing)
           for r in jobs.profile_overview(spark, folder).collect()}
    expected = {}
    for t, (types, cols) in raw_columns.items():
        for p, (c, vals) in enumerate(cols.items(), start=1):
            nn = sum(v is not None for v in vals)
            expected[(t, c)] = (p, _kind(types[c]), len(vals), nn, len(vals) - nn)
    assert got == expected


def test_exact_column_stats(spark, folder, raw_columns):
    got = {(r.table_name, r.column_name): r for r in jobs.profile_column_stats(spark, folder).collect()}
    for t, (types, cols) in raw_columns.items():
        for c, vals in cols.items():
            r = got[(t, c)]
            present = [v for v in vals if v is not None]
            assert r.distinct_count == len(set(present))
            kind = _kind(types[c])
            if kind in ("int", "bigint", "double") and present:
                s = sorted(float(v) for v in present)
                assert r.num_min == s[0] and r.num_max == s[-1]
                assert r.mean == pytest.approx(sum(s) / len(s))
                for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
                    assert v == pytest.approx(_quantile(s, q))
                if len(s) > 1:
                    m = sum(s) / len(s)
                    sd = math.sqrt(sum((x - m) ** 2 for x in s) / (len(s) - 1))
                    assert r.stddev == pytest.approx(sd)
            elif kind == "string" and present:
                assert (r.min_length, r.max_length) == (min(map(len, present)),
                                                        max(map(len, present)))
                assert r.num_min is None and r.p50 is None
            elif kind == "date" and present:
                assert (r.date_min, r.date_max) == (min(present), max(present))


def test_approx_stats_within_bounds(spark, sf01):
    exact = {(r.table_name, r.column_name): r
             for r in jobs.profile_column_stats(spark, sf01).collect()}
    approx = {(r.table_name, r.column_name): r
              for r in jobs.profile_column_stats_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert abs(a.distinct_count - e.distinct_count) <= 0.05 * e.distinct_count
        assert (a.num_min, a.num_max, a.min_length, a.date_max) == \
            (e.num_min, e.num_max, e.min_length, e.date_max)


def _rank_key(kind):
    if kind == "string":
        return lambda kv: (-kv[1], kv[0].encode("utf-8"))
    return lambda kv: (-kv[1], kv[0])


def test_top_values(spark, folder, raw_columns):
    got = {}
    for r in jobs.profile_top_values(spark, folder).collect():
        got.setdefault((r.table_name, r.column_name), []).append((r.rank, r.value, r["count"]))
    expected = {}
    for t, (types, cols) in raw_columns.items():
        for c, vals in cols.items():
            kind = _kind(types[c])
            if kind not in ("int", "bigint", "string"):
                continue
            counts = Counter(v for v in vals if v is not None)
            top = sorted(counts.items(), key=_rank_key(kind))[:5]
            if top:
                expected[(t, c)] = [(i, str(v), n) for i, (v, n) in enumerate(top, start=1)]
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_top_values_approx_within_bounds(spark, sf01):
    exact = {}
    for r in jobs.profile_top_values(spark, sf01).collect():
        exact.setdefault((r.table_name, r.column_name), {})[r.value] = r["count"]
    overview = {(r.table_name, r.column_name): r.non_null
                for r in jobs.profile_overview(spark, sf01).collect()}
    approx = {}
    for r in jobs.profile_top_values_approx(spark, sf01).collect():
        approx.setdefault((r.table_name, r.column_name), {})[r.value] = r["count"]
    for k, values in exact.items():
        n = overview[k]
        fifth = sorted(values.values(), reverse=True)[-1]
        for v, c in values.items():
            if c > fifth + 0.002 * n:
                assert v in approx[k]
                assert abs(approx[k][v] - c) <= 0.001 * n


def test_histograms(spark, folder, raw_columns):
    got = {}
    for r in jobs.profile_histograms(spark, folder).collect():
        got[(r.table_name, r.column_name, r.bin)] = (r.lower, r.upper, r["count"])
    expected = {}
    for t, (types, cols) in raw_columns.items():
        for c, vals in cols.items():
            if _kind(types[c]) not in ("int", "bigint", "double"):
                continue
            present = [float(v) for v in vals if v is not None]
            if not present:
                continue
            lo, hi = min(present), max(present)
            if hi == lo:
                expected[(t, c, 1)] = (lo, lo, len(present))
                continue
            bins = Counter(min(10, math.floor(10 * (v - lo) / (hi - lo)) + 1) for v in present)
            for b in range(1, 11):
                expected[(t, c, b)] = (lo + (b - 1) * (hi - lo) / 10, lo + b * (hi - lo) / 10,
                                       bins.get(b, 0))
    assert got.keys() == expected.keys()
    for k, (lower, upper, n) in expected.items():
        assert got[k][2] == n
        assert got[k][0] == pytest.approx(lower) and got[k][1] == pytest.approx(upper)


def test_correlations(spark, folder, raw_columns):
    got = {(r.table_name, r.column_a, r.column_b): r.correlation
           for r in jobs.profile_correlations(spark, folder).collect()}
    for t, (types, cols) in raw_columns.items():
        nums = [c for c in cols if _kind(types[c]) in ("int", "bigint", "double")]
        for i, a in enumerate(nums):
            for b in nums[i + 1:]:
                pairs = [(float(x), float(y)) for x, y in zip(cols[a], cols[b])
                         if x is not None and y is not None]
                r = got[(t, a, b)]
                if len(pairs) < 2:
                    assert r is None
                    continue
                n = len(pairs)
                mx = sum(p[0] for p in pairs) / n
                my = sum(p[1] for p in pairs) / n
                sxy = sum((x - mx) * (y - my) for x, y in pairs)
                sx = math.sqrt(sum((x - mx) ** 2 for x, _ in pairs))
                sy = math.sqrt(sum((y - my) ** 2 for _, y in pairs))
                if sx == 0 or sy == 0:
                    assert r is None
                else:
                    assert r == pytest.approx(sxy / (sx * sy), abs=1e-9)


def test_duplicates(spark, folder, raw_columns):
    got = {r.table_name: (r.repeated_rows, r.extra_copies)
           for r in jobs.profile_duplicates(spark, folder).collect()}
    for t, (_, cols) in raw_columns.items():
        counts = Counter(zip(*cols.values()))
        reps = [n for n in counts.values() if n > 1]
        assert got[t] == (len(reps), sum(n - 1 for n in reps))
