"""Near-duplicate groups by SimHash fingerprints and anchor points.

Texts are near duplicates when their 64-bit fingerprints differ in a few bits.
Pairs are found at anchor points: the words of a covering code, so that every
value has an anchor, its home, within the covering radius. Each fingerprint is
copied to every anchor within that radius plus the distance sought, hence to the
homes of all fingerprints that close, and is compared with those living there.

The code covers a third of the fingerprint at a time: of four differing bits, at
least one third holds no more than one. A code over all 64 bits that makes as few
copies would compare about ten times as many pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.grouping import linked_groups
from stationflow.llm.word_arrays import text_slices
from stationflow.session import stored, table

SHINGLE_WORDS = 4
DISTANCE = 4
#: First bit and width of every part that has anchors of its own.
PARTS = ((0, 22), (22, 21), (43, 21))
#: The first 15 bits of a part are covered by a Hamming code; the others of an anchor are free.
CODED_BITS, COVERING_RADIUS = 15, 1
#: Fingerprints at home at one anchor that a task compares at once; more are split over tasks.
HOME_ROWS = 1 << 14
PAIRS_AT_ONCE = 1 << 21
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """SimHash of a text's word shingles, repeated ones included; 0 without words.

    A bit is set when it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    size = min(SHINGLE_WORDS, len(words))
    spans = list(zip([0, *ends], [e - 1 for e in ends[size - 1:]]))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), _SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans[at:at + _SHINGLES_AT_ONCE]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            found = np.array([fingerprint(t.as_py()) for t in part.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found.view(np.int64))], ["id", "fp"])


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Parity checks of ``values``: 0 for an anchor, else the place (from 1) of the bit that leads to one."""
    out = np.zeros(len(values), dtype=np.int64)
    for bit in range(CODED_BITS):
        out ^= ((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) * (bit + 1)
    return out


def anchors(values: np.ndarray, width: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within ``distance`` of each of ``values``: indexes of the values, and the anchors."""
    flips = np.array([sum(1 << b for b in bits) for k in range(distance + 1)
                      for bits in itertools.combinations(range(width), k)], dtype=np.uint64)
    leads, checks = _syndromes(flips), _syndromes(values)
    rows, found = [], []
    for check in range(CODED_BITS + 1):
        at, near = np.flatnonzero(checks == check), flips[leads == check]
        rows.append(np.repeat(at, len(near)))
        found.append((values[at][:, None] ^ near).ravel())
    return np.concatenate(rows), np.concatenate(found)


def _at_anchors(distance: int):
    """Rows ``place, guest, fp``: a fingerprint at home (guest 0) or copied to an anchor (guest 1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << 14):
                fps = batch.column("fp").slice(at, 1 << 14).to_numpy(zero_copy_only=False).view(np.uint64)
                for number, (first, width) in enumerate(PARTS):
                    values = (fps >> np.uint64(first)) & np.uint64((1 << width) - 1)
                    for guest, reach in ((0, COVERING_RADIUS), (1, COVERING_RADIUS + distance // len(PARTS))):
                        rows, found = anchors(values, width, reach)
                        if not guest:  # of the anchors within the radius, the first is home
                            rows, one = np.unique(rows, return_index=True)
                            found = found[one]
                        place = found.astype(np.int64) + (number << 22)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(place), pa.array(np.full(len(place), guest, dtype=np.int32)),
                             pa.array(fps[rows].view(np.int64))], ["place", "guest", "fp"])
    return run


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as ``a``-``b`` do, no more than one for each node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], least)
        np.minimum.at(new, root[y], least)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def _compare(distance: int):
    """Links between guests and the fingerprints at home at the same anchor.

    Rows come sorted by anchor, those at home first. Only these are kept, and
    their number is bounded; guests pass through.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, homes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            place, guest = (batch.column(c).to_numpy() for c in ("place", "guest"))
            fps = batch.column("fp").to_numpy().view(np.uint64)
            places, homes = np.append(places, place[guest == 0]), np.append(homes, fps[guest == 0])
            visitors, at = fps[guest == 1], place[guest == 1]
            low, high = np.searchsorted(places, at, "left"), np.searchsorted(places, at, "right")
            total = np.cumsum(high - low)
            cuts = np.searchsorted(total, np.arange(0, (total[-1] if len(total) else 0) + PAIRS_AT_ONCE, PAIRS_AT_ONCE), "right")
            for i, j in zip(cuts, cuts[1:]):
                count = (high - low)[i:j]
                left = np.repeat(low[i:j] - np.cumsum(count) + count, count) + np.arange(count.sum())
                x, y = homes[left], np.repeat(visitors[i:j], count)
                close = (x < y) & (np.bitwise_count(x ^ y) <= distance)
                if close.any():
                    a, b = spanning_links(x[close].view(np.int64), y[close].view(np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            if len(place):
                still = places == place[-1]
                places, homes = places[still], homes[still]
    return run


def close_fingerprints(fps: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a, b`` that join all of the distinct ``fp`` (long) whose bits differ in ``distance`` places at most.

    Not every such pair is listed, but every one is joined, directly or through
    others. An anchor where very many live is split: each of its tasks compares
    some of them with all that are copied there.
    """
    rows = fps.mapInArrow(_at_anchors(distance), "place long, guest int, fp long")
    # No more rows than there are anchors, whatever the number of fingerprints.
    crowded = (rows.filter("guest = 0").groupBy("place").agg(F.ceil(F.count("*") / HOME_ROWS).cast("int").alias("tasks"))
               .filter("tasks > 1"))
    rows = rows.join(F.broadcast(crowded), "place", "left").withColumn("tasks", F.coalesce("tasks", F.lit(1)))
    tasks = F.when(F.col("guest") == 1, F.sequence(F.lit(0), F.col("tasks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("fp"), F.col("tasks")).cast("int")))
    placed = rows.select("guest", "fp", "place", F.explode(tasks).alias("task")).select(
        (F.col("place") + F.shiftleft(F.col("task").cast("long"), 24)).alias("place"), "guest", "fp")
    return placed.repartition("place").sortWithinPartitions("place", "guest").mapInArrow(_compare(distance), "a long, b long")


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       distance: int = DISTANCE) -> DataFrame:
    """``id, fp, group_id`` for every row of ``docs``.

    ``fp`` is the text's fingerprint; a null, empty or blank text has 0 and is
    linked like any other. ``group_id`` is the least id among the rows reachable
    over links, null where none of them has an id. Rows that repeat an id, or have
    none, are grouped by their own texts. An empty table gives an empty result.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(_fingerprints, "id long, fp long"), "fingerprints")
    distinct = signed.groupBy("fp").agg(F.min("id").alias("first"))
    groups = linked_groups(close_fingerprints(distinct.select("fp"), distance))
    rooted = (distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("group_id"))
    return signed.join(rooted.join(least, "root").select("fp", "group_id"), "fp").select("id", "fp", "group_id")


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of ``documents``: four-word
    shingles, four differing bits or fewer. Returns ``doc_id, fingerprint, component_id``."""
    found = fingerprint_groups(table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("group_id").alias("component_id"))
