"""Log health and event schemas on small made-up logs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from stationflow.plans.log_reports import log_health, schema_versions
from stationflow.sources.event_log import LOG_SCHEMA

NOON = datetime(2026, 4, 1, 12)


def _log(spark, *rows):
    """Records of ``(partition, offset, seconds after noon, value)``, made up for the tests."""
    return spark.createDataFrame(
        [("bike-events", p, o, None, v if v is None else v.encode(), NOON + timedelta(seconds=s)) for p, o, s, v in rows], LOG_SCHEMA)


def _event(**changes):
    return json.dumps({"ride_id": "R1", "event_type": "trip_start", "station_id": "S1", "timestamp": "2026-04-01T11:59:00Z"} | changes)


def test_health_counts_errors_lag_and_waits(spark):
    log = _log(spark, (0, 1, 0, _event()), (0, 1, 0, _event()), (0, 2, 10.5, None), (0, 3, 3000, _event()), (0, 4, 3605, "{"),
               (1, 1, 59, _event(timestamp="soon")))
    got = sorted(tuple(r) for r in log_health(log).collect())
    assert got == [(0, NOON, 3, 1, 3060.0, 2989.5), (0, NOON + timedelta(hours=1), 1, 1, None, 605.0), (1, NOON, 1, 0, None, None)]


def test_schemas_name_every_field_and_type(spark):
    log = _log(spark, (0, 1, 0, _event()), (0, 1, 0, _event()), (0, 2, 5, _event(ride_id="")), (0, 3, 1, _event(ride_id=7)),
               (0, 4, 2, '{"b": [1], "a": null, "a": {"x": 1}, "é,:": true, "B": 1.5e3}'), (0, 5, 3, " {} "), (0, 6, 4, "[]"), (0, 7, 4, "{} {}"),
               (0, 8, 4, None), (0, 9, 6, '{"a!": 1, "a": null}'))
    got = {r.schema: (r.records, r.first_time, r.last_time, r.readable) for r in schema_versions(log).collect()}

    def at(seconds):
        return NOON + timedelta(seconds=seconds)

    assert got == {
        "event_type:string,ride_id:string,station_id:string,timestamp:string": (2, at(0), at(5), True),
        "event_type:string,ride_id:number,station_id:string,timestamp:string": (1, at(1), at(1), False),
        "B:number,a:object,b:array,é,::boolean": (1, at(2), at(2), False),
        "": (1, at(3), at(3), False),
        "a:null,a!:number": (1, at(6), at(6), False)}
