"""Loads, history, restore, promotion and generated ids on hand-written
extracts and on the small test tables."""

from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from paddock.plans import warehouse
from paddock.plans.entities import ENTITIES, GOLD, SILVER
from paddock.plans.warehouse import Warehouse
from paddock.streaming.change_feed import keep_gold_current, run_change_feed

from conftest import multiset


def _wh(spark, tmp_path) -> Warehouse:
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, str(tmp_path / "wh"), f"silver_{tag}", f"gold_{tag}")


def _status(spark, rows):
    return spark.createDataFrame(rows, "statusId bigint, status string")


LOAD_1 = [(1, "a"), (2, "b"), (2, "b"), (3, None)]
LOAD_3 = [(1, "z"), (2, "b"), (2, "b"), (2, "b"), (4, "d")]


def test_loads_keep_the_largest_count_of_each_row(spark, tmp_path):
    wh = _wh(spark, tmp_path)
    sizes = []
    for rows in (LOAD_1, LOAD_1, LOAD_3):
        wh.load_silver("status", _status(spark, rows))
        sizes.append(wh.read(SILVER, "status").count())
    assert sizes == [4, 4, 7]
    stored = multiset(wh.read(SILVER, "status").collect())
    assert stored == multiset([(1, "a"), (2, "b"), (2, "b"), (2, "b"), (3, None), (1, "z"),
                               (4, "d")])
    history = [(r.load_id, r.rows_added) for r in
               wh.history(SILVER, "status").orderBy("load_id").collect()]
    assert history == [(1, 4), (2, 0), (3, 3)]
    # The silver snapshot holds only the latest extract.
    snap = spark.read.parquet(wh.snapshot_path(SILVER, "status")).collect()
    assert multiset(snap) == multiset(LOAD_3)


def test_restore_and_change_feed(spark, tmp_path):
    wh = _wh(spark, tmp_path)
    sink, ck = str(tmp_path / "feed"), str(tmp_path / "feed-ck")
    wh.load_silver("status", _status(spark, LOAD_1))
    first = run_change_feed(wh, SILVER, "status", sink, ck).count()
    wh.load_silver("status", _status(spark, LOAD_1))
    wh.load_silver("status", _status(spark, LOAD_3))
    out = run_change_feed(wh, SILVER, "status", sink, ck)
    assert first == 4 and out.count() == 7
    assert sorted(r.load_id for r in out.collect()) == [1, 1, 1, 1, 3, 3, 3]
    assert set(r.change_type for r in out.collect()) == {"insert"}
    restored = wh.restore(SILVER, "status", 1, f"{wh.dbs[SILVER]}.status_as_of_1")
    assert multiset(restored.collect()) == multiset(LOAD_1)
    assert wh.read(SILVER, "status").count() == 7


def test_gold_follows_silver_through_the_change_feed(spark, tmp_path):
    wh = _wh(spark, tmp_path)
    ck = str(tmp_path / "gold-ck")
    for rows in (LOAD_1, LOAD_1, LOAD_3):
        wh.load_silver("status", _status(spark, rows))
        keep_gold_current(wh, "status", ck)
    # Running again with nothing new adds nothing.
    gold = keep_gold_current(wh, "status", ck)
    assert multiset(gold.collect()) == multiset(wh.read(SILVER, "status").collect())
    snap = spark.read.parquet(wh.snapshot_path(GOLD, "status")).collect()
    assert multiset(snap) == multiset(gold.collect())


def test_stream_writes_its_own_rows_once(spark, tmp_path, monkeypatch):
    wh = _wh(spark, tmp_path)
    ck = str(tmp_path / "gold-ck")
    batches, append = [], wh.append_changes

    def twice(name, changes, stream, batch_id):
        # every batch is replayed, as after a stop before the stream's own commit
        batches.append((stream, batch_id, append(name, changes, stream, batch_id)))
        append(name, changes, stream, batch_id)

    monkeypatch.setattr(wh, "append_changes", twice)
    promote = wh.promote
    monkeypatch.setattr(wh, "promote", None)  # the stream never compares with silver
    for rows in (LOAD_1, LOAD_1, LOAD_3):
        wh.load_silver("status", _status(spark, rows))
        gold = keep_gold_current(wh, "status", ck)
        assert multiset(gold.collect()) == multiset(wh.read(SILVER, "status").collect())
    assert [b[1:] for b in batches] == [(0, 4), (1, 3)] and len({b[0] for b in batches}) == 1 and batches[0][0]
    monkeypatch.setattr(wh, "promote", promote)
    assert wh.promote("status")[1] == 0


def test_streams_and_promotions_in_any_order(spark, tmp_path):
    wh = _wh(spark, tmp_path)

    def gold_is_silver():
        return multiset(wh.read(GOLD, "status").collect()) == multiset(wh.read(SILVER, "status").collect())

    wh.load_silver("status", _status(spark, LOAD_1))
    wh.promote("status")
    wh.load_silver("status", _status(spark, LOAD_3))
    # a new stream starts with what the promotion has written already
    keep_gold_current(wh, "status", str(tmp_path / "a"), max_files_per_trigger=1)
    assert gold_is_silver()

    def changes(load_id):
        return (wh.read(SILVER, "status", with_load_id=True).withColumnRenamed("_load_id", "load_id")
                .where(F.col("load_id") == load_id))

    wh.append_changes("status", changes(1), "other", 0)
    wh.load_silver("status", _status(spark, [(5, "e"), (5, "e"), (6, "f")]))
    # a batch of which one row was written when the writer stopped
    load_id = wh.next_load_id(GOLD, "status")
    wh.record_load(GOLD, "status", load_id, 0, "stream other batch 1")
    spark.sql(f"INSERT INTO {wh.table(GOLD, 'status')} PARTITION (_load_id = {load_id}) VALUES (5, 'e')")
    assert wh.append_changes("status", changes(3), "other", 1) == 3 and gold_is_silver()
    # replayed after a promotion that covered it
    wh.load_silver("status", _status(spark, [(7, "g")]))
    wh.record_load(GOLD, "status", wh.next_load_id(GOLD, "status"), 0, "stream other batch 2")
    wh.promote("status")
    assert wh.append_changes("status", changes(4), "other", 2) == 0 and gold_is_silver()
    # a promotion that stopped before it was recorded
    wh.load_silver("status", _status(spark, [(8, "h"), (9, "i")]))
    load_id = wh.next_load_id(GOLD, "status")
    spark.sql(f"INSERT INTO {wh.table(GOLD, 'status')} PARTITION (_load_id = {load_id}) VALUES (9, 'i')")
    wh.append_changes("status", changes(5), "other", 3)
    assert gold_is_silver()


def _laps(spark, laps):
    return spark.createDataFrame([(1, 1, lap, lap, f"1:2{lap}.000", 80000 + lap) for lap in laps],
                                 "raceId bigint, driverId bigint, lap int, position int, "
                                 "time string, milliseconds bigint")


def test_generated_ids_are_stable_across_loads(spark, tmp_path):
    wh = _wh(spark, tmp_path)
    wh.load_silver("lap_times", _laps(spark, [1, 3]))
    before = {r.lap: r.lapTimesId for r in wh.read(SILVER, "lap_times").collect()}
    assert before == {1: 0, 3: 1}
    wh.load_silver("lap_times", _laps(spark, [1, 2, 3]))
    after = {r.lap: r.lapTimesId for r in wh.read(SILVER, "lap_times").collect()}
    assert after == {1: 0, 2: 2, 3: 1}
    snap = {r.lap: r.lapTimesId for r in
            spark.read.parquet(wh.snapshot_path(SILVER, "lap_times")).collect()}
    assert snap == after


def test_snapshot_reuses_ids_of_repeated_rows(spark, tmp_path):
    wh = _wh(spark, tmp_path)
    wh.load_silver("lap_times", _laps(spark, [1, 1, 2]))
    wh.load_silver("lap_times", _laps(spark, [1, 1, 1, 3]))
    table = wh.read(SILVER, "lap_times")
    ids = sorted(r.lapTimesId for r in table.collect())
    assert ids == [0, 1, 2, 3, 4]
    snap = spark.read.parquet(wh.snapshot_path(SILVER, "lap_times"))
    assert snap.count() == 4
    assert sorted(r.lapTimesId for r in snap.where("lap = 1").collect()) == [0, 1, 3]


def test_reload_adds_nothing_and_gold_names(spark, tmp_path, sf001):
    wh = _wh(spark, tmp_path)
    counts = {r.table_name: r.row_count for r in wh.full_load(sf001).collect()}
    again = {r.table_name: r.row_count for r in wh.full_load(sf001).collect()}
    assert counts == again
    assert counts["gold.DimDrivers"] == spark.read.parquet(f"{sf001}/drivers.parquet").count()
    assert counts["gold.FactDriverStandings"] == \
        spark.read.parquet(f"{sf001}/driver_standings.parquet").count()
    assert counts["silver.lap_times"] == spark.read.parquet(f"{sf001}/lap_times.parquet").count()
    assert ENTITIES["constructor_standings"].gold_name == "FactConstructorStandings"
    ids = wh.read(SILVER, "lap_times").agg(F.count("lapTimesId"), F.countDistinct("lapTimesId"),
                                           F.max("lapTimesId")).first()
    assert ids[0] == ids[1] == ids[2] + 1
    loads = wh.history().where("table_name = 'silver.races'").count()
    assert loads == 2


def test_new_session_state_recovered_before_loading(spark, tmp_path, sf001):
    root = str(tmp_path / "wh")
    first = Warehouse(spark, root, "silver_recover_a", "gold_recover_a")
    first.load_silver("drivers", spark.read.parquet(f"{sf001}/drivers.parquet"))
    # Another catalog namespace over the same storage, as a new session sees it.
    second = Warehouse(spark, root, "silver_recover_b", "gold_recover_b")
    second.load_silver("drivers", spark.read.parquet(f"{sf001}/drivers.parquet"))
    assert second.read(SILVER, "drivers").count() == \
        spark.read.parquet(f"{sf001}/drivers.parquet").count()
    assert [r.rows_added for r in second.history(SILVER, "drivers").orderBy("load_id").collect()] \
        == [30, 0]


def test_incremental_promotion_matches_silver(spark, tmp_path):
    wh = _wh(spark, tmp_path)
    wh.load_silver("status", _status(spark, LOAD_1))
    assert wh.promote("status")[1] == 4
    assert wh.promote("status")[1] == 0
    wh.load_silver("status", _status(spark, LOAD_3))
    # A promotion that stopped half-way: some of the new silver rows reached
    # gold, but no history entry was written.
    gold_table = wh.table(GOLD, "status")
    spark.createDataFrame([(2, "b"), (4, "d")], "statusId int, status string") \
        .createOrReplaceTempView("_half_promoted")
    spark.sql(f"INSERT INTO {gold_table} PARTITION (_load_id = 3) SELECT * FROM _half_promoted")
    wh.promote("status")
    gold, silver = wh.read(GOLD, "status").collect(), wh.read(SILVER, "status").collect()
    assert multiset(gold) == multiset(silver)
    assert wh.promote("status")[1] == 0
    snap = spark.read.parquet(wh.snapshot_path(GOLD, "status")).collect()
    assert multiset(snap) == multiset(silver)


def test_change_feed_in_bounded_batches(spark, tmp_path, sf001):
    wh = _wh(spark, tmp_path)
    results = spark.read.parquet(f"{sf001}/results.parquet")
    wh.load_silver("results", results.repartition(4))
    out = run_change_feed(wh, SILVER, "results", str(tmp_path / "out"), str(tmp_path / "ck"),
                          max_files_per_trigger=1)
    assert out.count() == results.count()
    gold = keep_gold_current(wh, "results", str(tmp_path / "gold-ck"), max_files_per_trigger=1)
    assert multiset(gold.collect()) == multiset(wh.read(SILVER, "results").collect())
    assert wh.history(GOLD, "results").count() > 1


def test_snapshot_ids_when_stored_ids_are_not_consecutive(spark, tmp_path):
    wh = _wh(spark, tmp_path)
    table = wh.ensure_table(SILVER, "lap_times")
    # Stored as an interrupted write could leave it: two copies of lap 1
    # with ids 0 and 2 in one load, lap 2 with id 1.
    spark.createDataFrame(
        [(0, 1, 1, 1, 1, "1:21.000", 81001), (2, 1, 1, 1, 1, "1:21.000", 81001),
         (1, 1, 1, 2, 2, "1:22.000", 80002)],
        "lapTimesId bigint, raceId int, driverId int, lap int, position int, time string, "
        "milliseconds bigint").createOrReplaceTempView("_stored_laps")
    spark.sql(f"INSERT INTO {table} PARTITION (_load_id = 1) SELECT * FROM _stored_laps")
    extract = spark.createDataFrame(
        [(1, 1, 1, 1, "1:21.000", 81001), (1, 1, 1, 1, "1:21.000", 81001),
         (1, 1, 1, 1, "1:21.000", 81001), (1, 1, 3, 3, "1:23.000", 80003)],
        "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds bigint")
    load_id, added = wh.load_silver("lap_times", extract)
    assert (load_id, added) == (2, 2)
    stored = {r.lapTimesId: r.lap for r in wh.read(SILVER, "lap_times").collect()}
    assert sorted(stored) == [0, 1, 2, 3, 4]
    snap = sorted((r.lap, r.lapTimesId) for r in
                  spark.read.parquet(wh.snapshot_path(SILVER, "lap_times")).collect())
    assert [lap for lap, _ in snap] == [1, 1, 1, 3]
    assert [i for lap, i in snap if lap == 1][:2] == [0, 2]
    assert len({i for _, i in snap}) == 4


def test_later_loads_compare_only_races_that_both_sides_have(spark, tmp_path, monkeypatch):
    compared = []
    compare = warehouse.copies_on_both_sides

    def counted(extract, stored, *names):
        compared.append((extract.count(), stored.count()))
        return compare(extract, stored, *names)

    monkeypatch.setattr(warehouse, "copies_on_both_sides", counted)
    wh = _wh(spark, tmp_path)

    def races(ids, laps):
        return _laps(spark, range(laps)).drop("raceId").crossJoin(spark.createDataFrame([(i,) for i in ids], "raceId bigint"))

    wh.load_silver("lap_times", races([1, 2, 3], 9))
    assert wh.load_silver("lap_times", races([3, 4], 10)) == (2, 11)
    assert compared == [(10, 9)]
    snapshot = spark.read.parquet(wh.snapshot_path("silver", "lap_times"))
    assert sorted(r.lapTimesId for r in snapshot.collect()) == list(range(18, 38))


def test_numbered_tables_store_numbers_as_differences(spark, tmp_path):
    """Numbers of the long tables are written without a dictionary, which would cost more
    time than space saved; the values come back as they were."""
    wh = _wh(spark, tmp_path)
    big = 2 ** 62
    laps = _laps(spark, range(200)).withColumn("milliseconds", F.col("milliseconds") + big)
    wh.load_silver("lap_times", laps)
    for folder in (wh.location(SILVER, "lap_times"), wh.snapshot_path(SILVER, "lap_times")):
        files = [pq.ParquetFile(f) for f in Path(folder).rglob("*.parquet")]
        groups = [f.metadata.row_group(g) for f in files for g in range(f.metadata.num_row_groups)]
        assert groups
        for group in groups:
            for column in (group.column(i) for i in range(group.num_columns)):
                assert not column.has_dictionary_page, column.path_in_schema
        read = spark.read.parquet(folder)
        assert sorted(r.milliseconds for r in read.collect()) == [big + 80000 + lap for lap in range(200)]
