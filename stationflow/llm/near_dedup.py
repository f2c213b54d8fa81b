"""Near-duplicate groups by SuperMinHash signatures.

A document is the set of its distinct word shingles; two documents are linked
when the sets' Jaccard similarity reaches the threshold, and a group is what
links join directly or through others. Copies with equal sets are folded into
one first. Banded SuperMinHash signatures then propose pairs, the full sets
decide on each, and a distributed union-find makes the groups.

Large groups stay cheap: a band's documents are first compared with one leader
only. What that leaves apart is then compared across groups, never within one,
and inside the join itself, so no link between groups is lost and no pair is
listed unless it is a link. The documents of one leader are dealt into blocks,
and each pair of blocks is a task's work of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.grouping import linked_groups
from stationflow.llm.word_arrays import mix, shingle_sets, text_slices
from stationflow.session import stored, table

SLOTS = 128
#: Slots in a band: at a similarity of 0.75 all 32 bands miss with a chance of 5 in a million.
BAND = 4
#: Bits of 128 that may differ between the sketches of a pair worth comparing: the mean for a
#: similarity of 0.75 is 16, with a deviation of 3.7.
SKETCH_BITS = 38
#: Cells of the filter that keeps documents without a candidate out of the shuffle (2 MB).
FILTER_CELLS = 1 << 24
#: Documents of a leader in a block. Blocks are compared in pairs, so no task has more to compare, however many a leader has.
BLOCK_DOCS = 512


def superminhash(elements: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature of a non-empty set of 64-bit hashes.

    In round j every element offers ``j + r`` (r uniform in [0, 1)) to the
    slot that comes j-th in its own random permutation. Once every slot holds
    less than j + 1, later rounds cannot change it, so a large set needs one
    or two rounds only.
    """
    least = np.full(slots, np.inf)
    state, order = elements, None
    for j in range(slots):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        value = (state >> np.uint64(12)).astype(np.float64) * 2.0 ** -52 + j
        pick = j + ((state & np.uint64(0xFFF)) * np.uint64(slots - j) >> np.uint64(12)).astype(np.int64)
        if j == 0:
            first = slot = pick
        else:
            rows = np.arange(len(elements))
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
                order[rows, first], order[:, 0] = 0, first
            slot = order[rows, pick]
            order[rows, pick] = order[:, j]
        np.minimum.at(least, slot, value)
        if least.max() < j + 1:
            break
    return least


def _signatures(shingle_words: int, slots: int, band: int):
    weights = mix(np.arange(1, band + 1, dtype=np.uint64)) | np.uint64(1)
    salts = mix(np.arange(1001, 1001 + slots // band, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes, keys, bands, sketches = [], [], [], []
                for shingles in shingle_sets(part.column("text"), shingle_words):
                    sizes.append(len(shingles))
                    if not len(shingles):
                        keys.append(None), bands.append(None), sketches.append((0, 0))
                        continue
                    keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    hashes = mix(superminhash(shingles, slots).view(np.uint64))
                    bands.append((mix((hashes.reshape(-1, band) * weights).sum(axis=1)) ^ salts).view(np.int64))
                    bits = np.packbits((hashes & np.uint64(1)).astype(np.uint8), bitorder="little")
                    sketches.append(bits[:16].view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())), pa.array([s[0] for s in sketches], pa.int64()),
                    pa.array([s[1] for s in sketches], pa.int64())], ["id", "n", "set_key", "bands", "s0", "s1"])
    return run


def _shingle_table(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = [s.view(np.int64) for s in shingle_sets(part.column("text"), shingle_words)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.list_(pa.int64()))],
                                                 ["id", "shingles"])
    return run


def _shingles(texts: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """``id, shingles`` of the documents in ``ids``, written to the shared folder.

    Only their texts are shuffled, and a few more that a filter of fixed size
    lets through.
    """
    cell = F.pmod(F.xxhash64("id"), F.lit(FILTER_CELLS))
    block, place = F.bitmap_bucket_number(cell), F.bitmap_bit_position(cell)
    cells = ids.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    wanted = (texts.withColumn("block", block).join(F.broadcast(cells), "block")
              .filter(F.getbit(byte, (place % 8).cast("int")) == 1).select("id", "text"))
    sets = wanted.mapInArrow(_shingle_table(shingle_words), "id long, shingles array<bigint>")
    return stored(sets.join(ids, "id", "left_semi"), "shingles")


def _similar(x: str, y: str, threshold: float) -> Column:
    """Whether two sets are similar enough; sets whose sizes rule it out are not compared."""
    shared = F.size(F.array_intersect(x, y))
    return ((F.least(F.size(x), F.size(y)) >= threshold * F.greatest(F.size(x), F.size(y)))
            & (shared >= threshold * (F.size(x) + F.size(y) - shared)))


def _block_pairs(placed: DataFrame, blocks: str) -> DataFrame:
    """``placed`` once for each pair ``lo, hi`` of blocks that a row's own ``block`` of its leader is in."""
    other = F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)).alias("other")
    return (placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")).select("*", other)
            .withColumns({"lo": F.least("block", "other"), "hi": F.greatest("block", "other")}).drop("other", blocks))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          threshold: float = 0.75, shingle_words: int = 5) -> DataFrame:
    """``id, n_shingles, group_id, kept`` for every row of ``docs``.

    ``n_shingles`` is the number of distinct shingles (a text with fewer words
    is one shingle); ``group_id`` is the least id reachable over links, the
    document's own included; the document with that id is ``kept``. A null,
    empty or blank text has no shingles and no links. Rows that repeat an id
    count as one document. A row without an id is kept and has no group. An
    empty table gives an empty result. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(
        _signatures(shingle_words, SLOTS, BAND),
        "id long, n long, set_key binary, bands array<bigint>, s0 long, s1 long"), "signatures")

    copies = signed.filter("n > 0 and id is not null").groupBy("set_key").agg(F.min("id").alias("rep"))
    distinct = signed.join(copies.select(F.col("rep").alias("id"), "set_key"), ["id", "set_key"], "left_semi")
    members = distinct.select("id", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).filter("leader < last")
    votes = stored(members.join(leaders, "band").groupBy("id", "leader").count(), "votes")
    sets = _shingles(texts, votes.select("id").distinct(), shingle_words)

    # One leader for each document: that with which it shares most bands.
    pairs = (votes.filter("id > leader").groupBy("id")
             .agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("leader")))
    links = stored(pairs.join(sets.withColumnRenamed("shingles", "x"), "id")
                   .join(sets.select(F.col("id").alias("leader"), F.col("shingles").alias("y")), "leader")
                   .filter(_similar("x", "y", threshold))
                   .select(F.col("id").alias("a"), F.col("leader").alias("b")), "leader-links")
    groups = linked_groups(links)

    # What leaders leave apart: documents that share a band, and so a leader, in different groups.
    placed = (votes.select("id", "leader").join(groups.select(F.col("node").alias("id"), "root"), "id", "left")
              .withColumn("root", F.coalesce("root", "id")))
    split = (placed.groupBy("leader").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n"))
             .filter("least < most").select("leader", F.ceil(F.col("n") / BLOCK_DOCS).cast("int").alias("blocks")))
    placed = _block_pairs(placed.join(split, "leader").join(distinct.select("id", "s0", "s1"), "id").join(sets, "id"), "blocks")
    x, y = placed.alias("x"), placed.alias("y")
    together = F.expr("x.leader = y.leader and x.lo = y.lo and x.hi = y.hi and (x.block != y.block or x.lo = x.hi)")
    differing = F.bit_count(F.expr("x.s0 ^ y.s0")) + F.bit_count(F.expr("x.s1 ^ y.s1"))
    across = x.join(y, together & (F.col("x.root") < F.col("y.root"))
                    & (differing <= SKETCH_BITS) & _similar("x.shingles", "y.shingles", threshold))
    groups = linked_groups(links.union(across.select("x.id", "y.id")))

    roots = (copies.join(groups.select(F.col("node").alias("rep"), "root"), "rep", "left")
             .select("set_key", F.coalesce("root", "rep").alias("root")))
    group = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return (signed.select("id", "n", "set_key").join(roots, "set_key", "left")
            .select("id", F.col("n").alias("n_shingles"), group.alias("group_id"), group.eqNullSafe(F.col("id")).alias("kept")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: five-word shingles, similarity
    of 0.75 or more. Returns ``doc_id, n_shingles, component_id, kept``."""
    found = near_duplicate_groups(table(spark, tables_dir, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "group_id": "component_id"})


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicate_groups` keeps, all columns included.

    Every row of a kept id stays, repeats too, and so does a row without an id.
    """
    dropped = near_duplicate_groups(docs, id_column, text_column).filter("not kept").select("id").distinct()
    dropped = stored(dropped.withColumnRenamed("id", "dropped id"), "dropped-ids")
    return docs.join(dropped, docs[id_column].cast("long") == dropped["dropped id"], "left_anti")
