"""Generic relational operators on small rows, including NULLs and ties."""

from __future__ import annotations

import duckdb

from pyspark.sql import functions as F

from paddock.operators.relational import (
    bridge_join_chain,
    except_all,
    except_distinct,
    filter_equals,
    flatten_struct,
    group_count,
    group_distinct,
    group_min,
    inner_dimension_join,
    left_lookup_join,
    limit_preview,
    mark_shared,
    project_columns,
    rename_column,
    signed_difference,
    top_k_by_aggregate,
)

from conftest import multiset


def test_count_of_key_counts_null_keys_as_zero(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    assert multiset(group_count(df, "k").collect()) == multiset([(1, 2), (None, 0)])


def test_top_k_breaks_ties_by_smallest_key(spark):
    df = spark.createDataFrame([(7, 5), (3, 5), (9, 1)], "k int, n bigint")
    assert [tuple(r) for r in top_k_by_aggregate(df, "n", ["k"], 1).collect()] == [(3, 5)]
    assert [r.k for r in top_k_by_aggregate(df, "n", ["k"], 3).collect()] == [3, 7, 9]


def test_min_distinct_and_preview(spark):
    df = spark.createDataFrame([(1, 1, 9), (1, 1, 4), (1, 2, None), (2, 1, 3)],
                               "a int, b int, v int")
    assert multiset(group_min(df, ["a", "b"], "v").collect()) == \
        multiset([(1, 1, 4), (1, 2, None), (2, 1, 3)])
    assert group_distinct(df, ["a", "b"]).count() == 3
    assert [tuple(r) for r in limit_preview(df, ["a", "b", "v"], 2).collect()] == \
        [(1, 1, 4), (1, 1, 9)]


def test_joins(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "k int, x int")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "k int, name string")
    assert left_lookup_join(fact, dim, "k", ["name"]).count() == 3
    assert inner_dimension_join(fact, dim, "k").count() == 2
    top = spark.createDataFrame([(5,)], "c int")
    bridge = spark.createDataFrame([(5, 1), (5, 1), (6, 2)], "c int, k int")
    assert [tuple(r) for r in bridge_join_chain(top, bridge, fact, "c", "k").collect()] == [(1, 10)]


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, (2, "x"))], "a int, s struct<b:int,c:string>")
    assert flatten_struct(df, "s").columns == ["a", "b", "c"]
    assert rename_column(df, "a", "z").columns == ["z", "s"]
    assert project_columns(df, ["a AS q", "s.*"]).columns == ["q", "b", "c"]
    assert filter_equals(df, "a", 1).count() == 1


def test_set_differences_match_sql(spark, sf01):
    lineitem = spark.read.parquet(f"{sf01}/lineitem.parquet")
    a = lineitem.select("l_orderkey", "l_linenumber")
    b = lineitem.where(F.col("l_returnflag") == "R").select("l_orderkey", "l_linenumber")
    con = duckdb.connect()
    q = f"SELECT l_orderkey, l_linenumber FROM '{sf01}/lineitem.parquet'"
    r = q + " WHERE l_returnflag = 'R'"
    assert except_all(a, b).count() == con.execute(
        f"SELECT COUNT(*) FROM ({q} EXCEPT ALL {r})").fetchone()[0]
    assert except_distinct(a, b).count() == con.execute(
        f"SELECT COUNT(*) FROM ({q} EXCEPT {r})").fetchone()[0]
    counted = signed_difference(a, b, "_m").agg(F.sum("_m")).first()[0]
    assert counted == except_all(a, b).count()


def test_multiset_difference_with_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None)], "k int, v string")
    assert multiset(except_all(a, b).collect()) == multiset([(1, None), (2, "x")])
    assert multiset(except_distinct(a, b).collect()) == multiset([(2, "x")])


def test_rows_without_a_partner_are_marked(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    right = spark.createDataFrame([(2,), (2,), (None,), (5,)], "k int")
    assert {(r.v, r.both) for r in mark_shared(left, right, "k", "both").collect()} == {
        ("a", False), ("b", True), ("c", True)}
    assert mark_shared(left, right.where("k > 9"), "k", "both").where("both").isEmpty()
