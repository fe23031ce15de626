"""Invariants of the dense panel and the features on generated sparse demand."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonecast.operators import demand as D
from zonecast.operators import features as FT

START = dt.datetime(2024, 1, 1, 0, 0)
cells = st.lists(
    st.tuples(st.integers(0, 60), st.integers(1, 6), st.integers(1, 9)), min_size=1, max_size=60,
    unique_by=lambda c: (c[0], c[1]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells)
def test_panel_is_zones_times_buckets_and_keeps_every_event(spark, sparse):
    rows = [(START + dt.timedelta(minutes=15 * b), z, n) for b, z, n in sparse]
    counts = spark.createDataFrame(rows, "pickup_window timestamp_ntz, zone_id int, trip_count long")
    panel = D.dense_panel(counts, "zone_id", 15).collect()
    buckets = max(b for b, _, _ in sparse) - min(b for b, _, _ in sparse) + 1
    zones = {z for _, z, _ in sparse}
    assert len(panel) == buckets * len(zones)
    assert sum(r.trip_count for r in panel) == sum(n for _, _, n in sparse)
    assert len({(r.pickup_window, r.zone_id) for r in panel}) == len(panel)
    feats = FT.feature_table(counts.sparkSession.createDataFrame(panel), "zone_id", True)
    assert feats.count() == max(0, buckets - 5) * len(zones)


def test_partitioning_changes_nothing(spark):
    rows = [(START + dt.timedelta(minutes=15 * b), z, (b * z) % 5 + 1) for b in range(40) for z in (1, 2, 3) if (b + z) % 3]
    counts = spark.createDataFrame(rows, "pickup_window timestamp_ntz, zone_id int, trip_count long")
    results = []
    for parts in (1, 7):
        panel = D.dense_panel(counts.repartition(parts), "zone_id", 15)
        feats = FT.feature_table(panel, "zone_id", True)
        results.append(sorted(tuple(r) for r in feats.select(F.col("*")).collect()))
    assert results[0] == results[1]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells, st.integers(0, 60))
def test_observed_features_match_brute_force(spark, sparse, as_of_bucket):
    from zonecast.operators.asof import observed_features

    rows = [(START + dt.timedelta(minutes=15 * b), z, n) for b, z, n in sparse]
    counts = spark.createDataFrame(rows, "pickup_window timestamp_ntz, zone_id int, trip_count long")
    as_of = START + dt.timedelta(minutes=15 * as_of_bucket)
    got = {r.zone_id: (r.n_history, r.lag_1, r.lag_2, r.rolling_mean_4)
           for r in observed_features(counts, "zone_id", as_of.strftime("%Y-%m-%d %H:%M:%S")).collect()}
    expected = {}
    for zone in {z for _, z, _ in sparse}:
        history = sorted((b, n) for b, z, n in sparse if z == zone and b <= as_of_bucket)
        if len(history) >= 4:
            last = [n for _, n in history[-4:]]
            expected[zone] = (len(history), float(last[-1]), float(last[-2]), sum(last) / 4)
    assert got == expected
