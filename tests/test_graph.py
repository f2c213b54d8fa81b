"""Communities on small graphs whose answer is plain to see."""

from __future__ import annotations

from stationflow.operators.graph import label_propagation


def _groups(spark, nodes, edges):
    found = label_propagation(spark.createDataFrame([(n,) for n in nodes], "id string"),
                              spark.createDataFrame(edges, "src string, dst string, w double")).collect()
    return sorted("".join(sorted(r.id for r in found if r.label == label)) for label in {r.label for r in found})


def test_partners_join_and_weak_ties_do_not(spark):
    triangles = [(a, b, 9.0) for t in ("abc", "def") for a in t for b in t if a < b]
    edges = [("x", "y", 3.0), ("y", "x", 2.0), ("z", "z", 8.0), ("c", "d", 1.0), *triangles]
    assert _groups(spark, "abcdefxyz", edges) == ["abc", "def", "xy", "z"]
