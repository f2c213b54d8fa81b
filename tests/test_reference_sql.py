"""Queries agree with their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os
from datetime import timezone

import duckdb
import pytest

from stationflow.plans import log_reports, stations, store, timeseries, trips, views

CASES = [
    (stations.bike_balance, stations.BIKE_BALANCE_SQL),
    (stations.last_activity, stations.LAST_ACTIVITY_SQL),
    (stations.busiest_station, stations.BUSIEST_STATION_SQL),
    (stations.event_type_mix, stations.EVENT_TYPE_MIX_SQL),
    (log_reports.decoded_events, log_reports.DECODED_EVENTS_SQL),
    (log_reports.offset_gap_report, log_reports.OFFSET_GAP_REPORT_SQL),
    (store.activity_ranking_upsert, store.ACTIVITY_RANKING_UPSERT_SQL),
    (trips.paired_trips, trips.PAIRED_TRIPS_SQL),
    (trips.trip_stats, trips.TRIP_STATS_SQL),
    (trips.od_route_counts, trips.OD_ROUTE_COUNTS_SQL),
    (trips.round_trip_share, trips.ROUND_TRIP_SHARE_SQL),
    (trips.duration_histogram, trips.DURATION_HISTOGRAM_SQL),
    (trips.suspicious_trips, trips.SUSPICIOUS_TRIPS_SQL),
    (stations.station_name_directory, stations.STATION_NAME_DIRECTORY_SQL),
    (timeseries.hourly_station_activity, timeseries.HOURLY_STATION_ACTIVITY_SQL),
    (timeseries.hourly_net_flow, timeseries.HOURLY_NET_FLOW_SQL),
    (timeseries.hourly_departure_profile, timeseries.HOURLY_DEPARTURE_PROFILE_SQL),
    (stations.busiest_stations_top10, stations.BUSIEST_STATIONS_TOP10_SQL),
    (stations.balance_extremes, stations.BALANCE_EXTREMES_SQL),
    (trips.top_routes, trips.TOP_ROUTES_SQL),
    (trips.trip_legs, trips.TRIP_LEGS_SQL),
    (trips.ride_half_join, trips.RIDE_HALF_JOIN_SQL),
    (log_reports.log_delivery_lag, log_reports.LOG_DELIVERY_LAG_SQL),
    (log_reports.key_skew_report, log_reports.KEY_SKEW_REPORT_SQL),
    (trips.daily_trip_summary, trips.DAILY_TRIP_SUMMARY_SQL),
    (trips.trip_stats_by_bike, trips.TRIP_STATS_BY_BIKE_SQL),
    (trips.trip_stats_by_rider, trips.TRIP_STATS_BY_RIDER_SQL),
    (trips.station_duration_percentiles, trips.STATION_DURATION_PERCENTILES_SQL),
    (timeseries.sliding_station_activity, timeseries.SLIDING_STATION_ACTIVITY_SQL),
    (timeseries.station_balance_timeline, timeseries.STATION_BALANCE_TIMELINE_SQL),
    (timeseries.daily_rebalancing_need, timeseries.DAILY_REBALANCING_NEED_SQL),
    (log_reports.event_quarantine, log_reports.EVENT_QUARANTINE_SQL),
    (trips.ride_completion_lag, trips.RIDE_COMPLETION_LAG_SQL),
    (trips.unmatched_ride_halves, trips.UNMATCHED_RIDE_HALVES_SQL),
    (trips.pending_halves_ttl, trips.PENDING_HALVES_TTL_SQL),
    (views.station_views_rebuild, views.STATION_VIEWS_REBUILD_SQL),
    (views.station_state_changelog, views.STATION_STATE_CHANGELOG_SQL),
    (views.views_as_of_time, views.VIEWS_AS_OF_TIME_SQL),
    (views.trip_totals_changelog, views.TRIP_TOTALS_CHANGELOG_SQL),
    (timeseries.station_activity_sessions, timeseries.STATION_ACTIVITY_SESSIONS_SQL),
    (store.view_store_typed, store.VIEW_STORE_TYPED_SQL),
    (store.store_station_answers, store.STORE_STATION_ANSWERS_SQL),
    (store.store_busiest_station, store.STORE_BUSIEST_STATION_SQL),
    (store.ranking_store_consistency, store.RANKING_STORE_CONSISTENCY_SQL),
]
TABLES = ("event_log", "view_updates", "activity_ranking", "view_store")


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_reference_sql(spark, data_dir, folder, query, sql):
    d = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = query(spark, d)
    got_rows = [tuple(r) for r in got.collect()]
    assert _rows(got_rows) == _rows(want)
