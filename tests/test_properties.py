"""Properties of loads over random sequences of small extracts."""

from __future__ import annotations

import uuid
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.plans.entities import SILVER
from paddock.plans.warehouse import Warehouse

ROWS = st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", None]))
EXTRACTS = st.lists(st.lists(ROWS, max_size=6), min_size=1, max_size=3)
SLOW = settings(max_examples=4, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(extracts=EXTRACTS)
def test_stored_copies_follow_the_largest_extract_count(spark, tmp_path, extracts):
    tag = uuid.uuid4().hex[:8]
    wh = Warehouse(spark, str(tmp_path / tag), f"silver_p{tag}", f"gold_p{tag}")
    largest: Counter = Counter()
    for rows in extracts + [extracts[-1]]:
        wh.load_silver("status", spark.createDataFrame(rows, "statusId bigint, status string"))
        for row, n in Counter(rows).items():
            largest[row] = max(largest[row], n)
        stored = Counter(tuple(r) for r in wh.read(SILVER, "status").collect())
        assert stored == +largest
    # The repeated last extract added nothing.
    assert wh.history(SILVER, "status").orderBy("load_id").collect()[-1].rows_added == 0


LAPS = st.tuples(st.integers(1, 2), st.integers(1, 2), st.integers(1, 3))


@SLOW
@given(extracts=st.lists(st.lists(LAPS, max_size=6), min_size=1, max_size=3))
def test_generated_ids_stay_dense_and_unique(spark, tmp_path, extracts):
    tag = uuid.uuid4().hex[:8]
    wh = Warehouse(spark, str(tmp_path / tag), f"silver_q{tag}", f"gold_q{tag}")
    kept: dict = {}
    for rows in extracts:
        laps = [(r, d, lap, lap, None, 1000 * lap) for r, d, lap in rows]
        wh.load_silver("lap_times", spark.createDataFrame(
            laps, "raceId bigint, driverId bigint, lap int, position int, time string, "
                  "milliseconds bigint"))
        table = wh.read(SILVER, "lap_times").collect()
        ids = sorted(r.lapTimesId for r in table)
        assert ids == list(range(len(ids)))
        for r in table:
            kept.setdefault(r.lapTimesId, tuple(r))
            assert kept[r.lapTimesId] == tuple(r)
