"""The key-value view store: upserts, ranking and answers."""

from __future__ import annotations

import os

import pandas as pd

from stationflow.plans import store
from stationflow.sources.view_tables import committed_sequence, current_version, list_names


def _python_store(d):
    base = pd.read_parquet(os.path.join(d, "view_store.parquet"))
    upd = pd.read_parquet(os.path.join(d, "view_updates.parquet")).drop_duplicates(["batch_id", "seq"])
    hashes = {r.key: dict(r.fields) for r in base.itertuples()}
    suffix = {"station_state": "state", "trip_stats": "trip_stats"}
    for r in upd.sort_values(["batch_id", "seq"]).itertuples():
        if r.kind not in suffix:
            continue
        hashes.setdefault(f"station:{r.station_id}:{suffix[r.kind]}", {}).update(dict(r.fields))
    return hashes


def test_store_upsert_matches_sequential_apply(spark, odd_dir):
    want = _python_store(odd_dir)
    got = {r.key: dict(r.fields) for r in store.upserted_store(spark, odd_dir).collect()}
    assert got == want


def test_ranking_upsert_matches_sequential_apply(spark, odd_dir):
    ranking = pd.read_parquet(os.path.join(odd_dir, "activity_ranking.parquet"))
    scores = dict(zip(ranking.station_id, ranking.score))
    upd = pd.read_parquet(os.path.join(odd_dir, "view_updates.parquet")).drop_duplicates(["batch_id", "seq"])
    for r in upd.sort_values(["batch_id", "seq"]).itertuples():
        if r.kind == "station_state" and pd.notna(r.activity_score):
            scores[r.station_id] = float(r.activity_score)
    got = {r.station_id: r.score for r in store.activity_ranking_upsert(spark, odd_dir).collect()}
    assert got == scores
    best = max(scores.items(), key=lambda kv: (kv[1], kv[0].encode()))
    row = store.store_busiest_station(spark, odd_dir).first()
    assert (row.station_id, row.event_count) == (best[0], int(best[1]))


def test_redelivery_changes_nothing(spark, odd_dir):
    base = spark.read.parquet(os.path.join(odd_dir, "view_store.parquet"))
    upd = spark.read.parquet(os.path.join(odd_dir, "view_updates.parquet"))
    once = {r.key: dict(r.fields) for r in store.apply_updates(base, upd).collect()}
    twice = {r.key: dict(r.fields) for r in store.apply_updates(base, upd.unionByName(upd)).collect()}
    again = {r.key: dict(r.fields) for r in store.apply_updates(store.apply_updates(base, upd), upd).collect()}
    assert once == twice == again


def test_answers_are_typed(spark, odd_dir):
    rows = store.store_station_answers(spark, odd_dir).collect()
    assert rows
    for r in rows:
        if r.departure_trips == 0:
            assert r.avg_departure_seconds is None
    issues = {r.issue for r in store.ranking_store_consistency(spark, odd_dir).collect()}
    assert issues <= {"no_state", "no_score", "bad_count", "mismatch"}


def test_store_and_ranking_are_one_version(spark, odd_dir, scratch):
    store.publish_updates(spark, odd_dir, scratch)
    assert sorted(list_names(spark, f"{scratch}/{current_version(spark, scratch)}")) == ["activity_ranking", "store"]
    assert len(committed_sequence(spark, scratch)) == 1


def _store(spark, hashes):
    return spark.createDataFrame(list(hashes.items()), "key string, fields map<string,string>")


def test_audit_lists_each_differing_field(spark):
    held = _store(spark, {"station:a:b:state": {"last_timestamp": "t", "last_event_type": "e", "balance": "01", "event_count": "3"},
                          "station:gone:trip_stats": {"depart_sum": "5"}, "station:a:b:legacy": {"balance": "9"}})
    views = spark.createDataFrame([("a:b", "t", "e", 1, 3, 0, 0, 0, 0), ("new", "t", "e", -1, 1, 0, 0, 0, 2)], ", ".join(
        ["station_id string", "last_timestamp string", "last_event_type string"]
        + [f"{c} long" for c in ("balance", "event_count", "depart_sum", "depart_count", "arrive_sum", "arrive_count")]))
    got = {tuple(r) for r in store.differing_fields(held, views).collect()}
    assert got == {("a:b", "balance", "01", "1"), ("gone", "depart_sum", "5", "0"), ("new", "last_timestamp", None, "t"),
                   ("new", "last_event_type", None, "e"), ("new", "balance", None, "-1"), ("new", "event_count", None, "1"),
                   ("new", "arrive_count", "0", "2")}


def test_lookup_tells_known_stations_from_unknown(spark):
    held = _store(spark, {"station:a:state": {"last_timestamp": "", "last_event_type": "e", "balance": "0"},
                          "station:a:trip_stats": {"depart_sum": "10", "depart_count": "4", "arrive_count": "1\n"},
                          "station:b:state": {"last_timestamp": "t", "balance": "x"}, "station:b:trip_stats": {}})
    ids = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "station_id string")
    got = sorted(tuple(r) for r in store.look_up_stations(held, ids).collect())
    assert got == [("a", False, None, None, True, 0, True, 2.5, None, 4, 0),
                   ("b", True, "t", None, False, None, False, None, None, None, None),
                   ("c", False, None, None, False, None, False, None, None, None, None)]
