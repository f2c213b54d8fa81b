"""Decoding and validation of the event log."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pandas as pd

from stationflow.session import table
from stationflow.sources.event_log import EVENT_FIELDS, LOG_SCHEMA, classify, decode_events, quarantine

T0 = datetime(2026, 4, 1, 8, 0)


def _event(**changes):
    """An event whose fields hold free text: decoding checks that they are strings, not what they say."""
    return {name: f"any {name.replace('_', ' ')}" for name in EVENT_FIELDS} | changes


def _log(spark, values):
    rows = []
    for i, v in enumerate(values):
        raw = v if (v is None or isinstance(v, bytes)) else (v if isinstance(v, str) else json.dumps(v)).encode()
        rows.append(("bike-events", 0, i, b"S1", raw, T0))
    return spark.createDataFrame(rows, LOG_SCHEMA)


# Deliberately malformed records, made up for these tests.
CASES = [
    (_event(), None, None),
    ('{"ride_id": "R1", "event_type": "trip_start", "station_id": "S1", "timestamp": "t"} trailing', "not_json", None),
    ('{"ride_id": "R1", "event_type": "trip_start", "station_id": "S1", "timestamp": "t"}}', "not_json", None),
    ('{"ride_id": "R1", "event_type": "trip_start", "station_id": "S1", "timestamp": "t"} {}', "not_json", None),
    ('  {"ride_id": "R1", "event_type": "trip_start", "station_id": "S1", "timestamp": "t"}\n', None, None),
    ('{"ride_id": "R1", "event_type": "trip_start", "station_id": "S1", "timestamp": "t", "n": {"a": [1, {}]}}',
     None, None),
    ('{"ride_id": "R1", "event_type": "trip_start", "station_id": "S1", "timestamp": "t", "n": {"a": 1}} x',
     "not_json", None),
    ('{"ride_id": "R1", "event_type": "trip_st', "not_json", None),
    ("{'ride_id': 'R1', 'event_type': 'trip_end', 'station_id': 'S1', 'timestamp': 't'}", "not_json", None),
    ("42", "not_object", None),
    ("null", "not_object", None),
    ("[]", "not_object", None),
    ('"text"', "not_object", None),
    ("", "not_json", None),
    (None, "not_json", None),
    (b"\xff\xfe{}", "not_json", None),
    (_event(station_id=""), "missing_field", "station_id"),
    (_event(station_id=None), "missing_field", "station_id"),
    (_event(station_id=0), "missing_field", "station_id"),
    ({k: v for k, v in _event().items() if k != "ride_id"}, "missing_field", "ride_id"),
    (_event(timestamp=""), "missing_field", "timestamp"),
    (_event(event_type=False), "missing_field", "event_type"),
    (_event(station_id="0"), None, None),
    (_event(station_id=" "), None, None),
    (_event(source="replay-1", note="x" * 5000), None, None),
    (_event(station_name=7, member_casual=None), None, None),
    ('{"ride_id": "R\\u00e9\\"1", "event_type": "trip_end", "station_id": "S1", "timestamp": "t"}', None, None),
    ('{"ride_id": "R1", "ride_id": "R2", "event_type": "trip_end", "station_id": "S1", "timestamp": "t"}',
     None, None),
    ('{"ride_id": "{not a brace}", "event_type": "trip_end", "station_id": "S1", "timestamp": "t"}', None, None),
    (_event(**{"a<b": 1, "z>d": 2, "x, ride_id: STRING,": 3}), None, None),
    ({"a": {"b": {"c": {"d": {"e": {"f": {"ride_id": "deep"}}}}}}} | {k: v for k, v in _event().items() if k != "ride_id"},
     "missing_field", "ride_id"),
    (_event(ride_id=12, deep={"a": {"b": {"c": {"d": {"e": {"ride_id": "deep"}}}}}}), "missing_field", "ride_id"),
    ("-0.5e+3 ", "not_object", None),
    ("true]", "not_json", None),
    ("null,", "not_json", None),
    ("false}", "not_json", None),
    ('"text"]', "not_json", None),
    ("12:", "not_json", None),
    ("[1],", "not_json", None),
]


def test_validity_reasons(spark):
    log = _log(spark, [c[0] for c in CASES])
    got = {r.offset: (r.reason, r.field) for r in classify(log).select("offset", "reason", "field").collect()}
    for i, (_, reason, field) in enumerate(CASES):
        assert got[i] == (reason, field), (i, CASES[i][0])


def test_decoded_fields(spark):
    log = _log(spark, [c[0] for c in CASES])
    rows = {r.offset: r for r in decode_events(log).collect()}
    assert set(rows) == {i for i, c in enumerate(CASES) if c[1] is None}
    assert rows[0].station_name == "any station name"
    assert rows[25].station_name is None and rows[25].member_casual is None
    assert rows[26].ride_id == 'Ré"1'
    assert rows[27].ride_id == "R2"
    assert rows[28].ride_id == "{not a brace}"


def test_plain_records_are_read_without_their_types(spark):
    """Only records with escapes, other types or other text need the slower parser."""
    plain = [_event(), '{"ride_id":"R1","ride_id":"R2","event_type":"e","station_id":"S:{1}","timestamp":"t"}']
    other = [_event(station_name='"A"'), _event(station_name=7), json.dumps(_event()) + "x", '{"a": "b"}', "1", None]
    rows = classify(_log(spark, plain + other)).orderBy("offset").collect()
    assert [r.plain for r in rows] == [True] * 2 + [False] * 6
    assert (rows[1].vals.ride_id, rows[1].vals.station_id, rows[2].vals.station_name) == ("R2", "S:{1}", '"A"')


def test_repeated_records_collapse(spark):
    log = _log(spark, [_event()])
    doubled = log.unionByName(log)
    assert decode_events(doubled).count() == 1
    assert quarantine(_log(spark, ["42"]).unionByName(_log(spark, ["42"]))).count() == 1


def _python_reason(raw):
    if raw is None:
        return "not_json"
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    for f in ("ride_id", "event_type", "station_id", "timestamp"):
        if not (isinstance(obj.get(f), str) and obj.get(f)):
            return "missing_field"
    return None


def test_odd_table_against_python_json(spark, odd_dir):
    log = table(spark, odd_dir, "event_log")
    got = classify(log).select("partition", "offset", "reason").toPandas().drop_duplicates()
    raw = pd.read_parquet(os.path.join(odd_dir, "event_log.parquet"))
    raw["want"] = raw["value"].map(_python_reason)
    want = raw[["partition", "offset", "want"]].drop_duplicates()
    merged = want.merge(got, on=["partition", "offset"])
    assert len(merged) == len(want)
    assert (merged["want"].fillna("ok") == merged["reason"].fillna("ok")).all()
    valid = decode_events(log)
    assert valid.count() == int(want["want"].isna().sum())
    assert valid.count() + quarantine(log).count() == len(want)
