"""Batch demand jobs against their DuckDB statements, on the sf0.01 and odd tables."""

import pytest

from tests.oracle import assert_matches, duck
from zonecast.plans import bookings, bookings_sql, trips, trips_sql

TRIP_CASES = [
    (trips.zone_lookup_clean, trips_sql.ZONE_LOOKUP_CLEAN),
    (trips.trip_demand_counts, trips_sql.TRIP_DEMAND_COUNTS),
    (trips.trip_demand_counts_named, trips_sql.TRIP_DEMAND_COUNTS_NAMED),
    (trips.trip_top_demand_cells, trips_sql.TRIP_TOP_DEMAND_CELLS),
    (trips.trip_demand_windows, trips_sql.TRIP_DEMAND_WINDOWS),
    (trips.trip_demand_panel, trips_sql.TRIP_DEMAND_PANEL),
    (trips.trip_feature_table, trips_sql.TRIP_FEATURE_TABLE),
    (trips.trip_split_membership, trips_sql.TRIP_SPLIT_MEMBERSHIP),
    (trips.trip_split_summary, trips_sql.TRIP_SPLIT_SUMMARY),
    (trips.trip_baseline_errors, trips_sql.TRIP_BASELINE_ERRORS),
    (trips.trip_mean_baseline_errors, trips_sql.TRIP_MEAN_BASELINE_ERRORS),
    (trips.trip_asof_features, trips_sql.TRIP_ASOF_FEATURES),
    (trips.trip_asof_features_aligned, trips_sql.TRIP_ASOF_FEATURES_ALIGNED),
    (trips.trip_naive_zone_ranking, trips_sql.TRIP_NAIVE_ZONE_RANKING),
]

BOOKING_CASES = [
    (bookings.booking_pickup_times, bookings_sql.BOOKING_PICKUP_TIMES),
    (bookings.booking_demand_counts, bookings_sql.BOOKING_DEMAND_COUNTS),
    (bookings.booking_top_demand_cells, bookings_sql.BOOKING_TOP_DEMAND_CELLS),
    (bookings.booking_demand_windows, bookings_sql.BOOKING_DEMAND_WINDOWS),
    (bookings.booking_zone_dictionary, bookings_sql.BOOKING_ZONE_DICTIONARY),
    (bookings.booking_demand_panel, bookings_sql.BOOKING_DEMAND_PANEL),
    (bookings.booking_feature_table, bookings_sql.BOOKING_FEATURE_TABLE),
    (bookings.booking_split_membership, bookings_sql.BOOKING_SPLIT_MEMBERSHIP),
    (bookings.booking_split_summary, bookings_sql.BOOKING_SPLIT_SUMMARY),
    (bookings.booking_baseline_errors, bookings_sql.BOOKING_BASELINE_ERRORS),
    (bookings.booking_mean_baseline_errors, bookings_sql.BOOKING_MEAN_BASELINE_ERRORS),
    (bookings.booking_asof_features, bookings_sql.BOOKING_ASOF_FEATURES),
    (bookings.booking_asof_features_aligned, bookings_sql.BOOKING_ASOF_FEATURES_ALIGNED),
    (bookings.booking_naive_zone_ranking, bookings_sql.BOOKING_NAIVE_ZONE_RANKING),
]


@pytest.mark.parametrize("job,sql", TRIP_CASES + BOOKING_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_statement_sf001(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", TRIP_CASES + BOOKING_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_statement_odd(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), duck(odd_dir), sql)
