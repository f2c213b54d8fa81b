"""Phrases whose words occur together far more often than their parts suggest.

The corpus is a weighted de Bruijn graph: an edge is a stretch of five words and
joins the nodes that its first and its last four words name. Edges are counted
once, one for each word of the corpus, and shorter where a piece of text ends. The
count of a shorter phrase is the flow through its node: that of all edges which
begin with it, plus that of the piece ends which do.

A phrase that some word always precedes or follows lies on an unbranched path;
such paths are folded into their longest phrase. Only frequent phrases are wanted,
so edges are cut where a pair or triple of words is rare. That cannot change the
count of a frequent phrase, as all of its parts are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.llm.word_arrays import gram_hashes, mix, text_bytes, text_slices, word_hashes
from stationflow.session import stored, table

LONGEST = 5
LEAST_COUNT = 100
PHRASES = 2000
PARTS = 64
#: Lengths of the stretches whose rare ones cut edges.
CUTS = (2, 3)
#: Bits that remember the frequent stretches (8 MB, whatever the corpus); where they fill up, fewer edges are cut.
CELLS = 1 << 26
_SLICE_BYTES = 1 << 20

# Byte classes: A-Z as a-z, a tab as a space, and every sign that ends a piece as a line feed.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 0x20
_FOLDED[0x09] = 0x20
_FOLDED[list(b".,;:!?\n\v\f\r")] = 0x0A


class _Words:
    """The words of some texts, and how many remain in the piece from each one on."""

    def __init__(self, texts: pa.Array, salt: np.uint64):
        data, bounds = text_bytes(texts)
        data = _FOLDED[data]
        apart = (data == 0x20) | (data == 0x0A)
        begins = ~apart
        begins[1:] &= apart[:-1]
        heads = bounds[:-1][np.diff(bounds) > 0]
        begins[heads] = ~apart[heads]
        starts = np.flatnonzero(begins)
        piece = np.cumsum(data == 0x0A)[starts] + np.searchsorted(bounds, starts, "right")
        letters = np.concatenate([[0], np.cumsum(~apart)])
        sizes = np.diff(letters[np.append(starts, len(data))])
        self.count = len(starts)
        self.room = np.searchsorted(piece, piece, "right") - np.arange(self.count)
        self.hashes = word_hashes(data, starts) + salt
        # All words again, each with one space behind it.
        self.ends = np.cumsum(sizes + 1)
        self.text = np.full(len(data) + self.count, 0x20, dtype=np.uint8)
        self.text[np.flatnonzero(~apart) + np.repeat(self.ends - sizes - 1 - starts, sizes)] = data[~apart]

    def keys(self, size: int) -> np.ndarray:
        """Hashes of the ``size`` words from each word on; without meaning where fewer remain."""
        found = gram_hashes(self.hashes, size)
        return np.append(found, np.zeros(self.count - len(found), dtype=np.uint64))

    def reach(self, filters: dict[int, np.ndarray]) -> np.ndarray:
        """Words from each one on that no rare stretch and no piece end cuts, at most :data:`LONGEST`."""
        reach = np.minimum(self.room, LONGEST)
        place = np.arange(self.count)
        for size, bits in filters.items():
            cell = self.keys(size) & np.uint64(CELLS - 1)
            frequent = ((bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            cut = np.where(frequent & (self.room >= size), self.count, place)
            cut = np.minimum.accumulate(cut[::-1])[::-1]
            reach = np.minimum(reach, cut - place + size - 1)
        return reach

    def phrases(self, lengths: np.ndarray) -> pa.Array:
        """The ``lengths`` words from each word on, joined by spaces."""
        starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        sizes = self.ends[np.arange(self.count) + lengths - 1] - 1 - starts
        total = np.concatenate([[0], np.cumsum(sizes)])
        taken = self.text[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])]
        return pa.Array.from_buffers(pa.large_string(), self.count, [None, pa.py_buffer(total.astype(np.int64)), pa.py_buffer(taken)])


def _words(batch: pa.RecordBatch) -> Iterator[tuple[str, _Words]]:
    for lang in pc.unique(batch.column("lang")).to_pylist():
        salt = mix(word_hashes(np.frombuffer(lang.encode() + b".", np.uint8), np.zeros(1, np.int64)))[0]
        for part in text_slices(batch.filter(pc.equal(batch.column("lang"), lang)), "text", _SLICE_BYTES):
            words = _Words(part.column("text"), salt)
            if words.count:
                yield lang, words


def _stretches(size: int, filters: dict[int, Broadcast]):
    """Rows ``key, count`` of all stretches of ``size`` words that ``filters`` leave whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = {n: f.value for n, f in filters.items()}
        for batch in batches:
            for _, words in _words(batch):
                keys, counts = np.unique(words.keys(size)[words.reach(bits) >= size], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])
    return run


def _edges(filters: dict[int, Broadcast]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = {n: f.value for n, f in filters.items()}
        for batch in batches:
            for lang, words in _words(batch):
                found = pc.value_counts(words.phrases(words.reach(bits)))
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(found)), found.field("values").cast(pa.string()), found.field("counts")],
                    ["lang", "phrase", "count"])
    return run


def _frequent(stretches: DataFrame, least_count: int) -> np.ndarray:
    """One bit for each cell that holds a stretch counted ``least_count`` times or more."""
    cell = F.pmod("key", F.lit(CELLS)) + 1
    blocks = (stretches.groupBy("key").agg(F.sum("count").alias("count")).filter(F.col("count") >= least_count)
              .groupBy(F.bitmap_bucket_number(cell).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")))
    bits = np.zeros(CELLS // 8, dtype=np.uint8)
    for row in blocks.toLocalIterator():
        bits[(row["block"] - 1) * len(row["bits"]):row["block"] * len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def phrase_counts(texts: DataFrame, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Counts of all frequent phrases of up to five words, and of all words.

    ``texts``: ``lang, text``. Returns ``lang, phrase, words, count`` and ``lang, n``.
    """
    filters: dict[int, Broadcast] = {}
    for size in CUTS:
        rows = texts.mapInArrow(_stretches(size, dict(filters)), "key long, count long")
        filters[size] = texts.sparkSession.sparkContext.broadcast(_frequent(rows, least_count))
    edges = stored(texts.mapInArrow(_edges(filters), "lang string, phrase string, count long")
                   .groupBy("lang", "phrase").agg(F.sum("count").alias("count")), "phrase-edges")
    length = F.size(F.split("phrase", " "))
    flows = (edges.select("lang", "count", "phrase", F.explode(F.sequence(F.lit(1), length)).alias("words"))
             .groupBy("lang", F.expr("substring_index(phrase, ' ', words)").alias("phrase"), "words")
             .agg(F.sum("count").alias("count")).filter(F.col("count") >= least_count))
    return stored(flows, "phrase-counts"), edges.groupBy("lang").agg(F.sum("count").alias("n"))


def unfolded(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more that no single word always precedes or follows.

    The others lie within a longer phrase that occurs as often. It is enough to
    look one word further: whatever lies between the two occurs as often, too.
    """
    rest = F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)")
    inner = (counts.filter("words > 2")
             .select("lang", "count", F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), rest)).alias("phrase"))
             .distinct())
    return counts.filter("words > 1").join(inner, ["lang", "phrase", "count"], "left_anti")


def find_collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                      least_count: int = LEAST_COUNT, phrases: int = PHRASES) -> DataFrame:
    """The ``phrases`` strongest collocations of each language of ``docs``.

    Returns ``lang, rank, phrase, a, l, r, n, score``. ``a`` counts the phrase, ``l``
    and ``r`` the two parts of its weakest cut, ``n`` all words of the language, and
    ``score`` is ``1000 * a * n / (l * r)``, rounded down. Among cuts of equal score
    the first counts; phrases of equal score go by ``a``, then by their bytes.
    ``A``-``Z`` count as ``a``-``z``, and no phrase crosses a punctuation mark or line end.

    A null language is ``und``; a null, empty or blank text has no words. Repeated rows
    count each time. An empty table gives an empty result, and other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    counts, totals = phrase_counts(texts, least_count)
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    left = F.expr("substring_index(phrase, ' ', cut)")
    parts = (unfolded(counts).select("lang", "phrase", F.col("count").alias("a"), "words", cut)
             .withColumn("left", left).withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    known = counts.select("lang", "phrase", "count")
    scored = (parts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
              .join(F.broadcast(totals), "lang"))
    whole = {c: f"cast({c} as decimal(17, 0))" for c in ("a", "n", "l", "r")}
    score = F.expr("({a} * {n} * 1000bd) div ({l} * {r})".format(**whole))
    weakest = (scored.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
               .agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))
               .select("lang", "phrase", "a", "w.l", "w.r", "n", "w.score"))
    # The strongest of each part of a language first, so that no task ranks all of its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    strong = weakest.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("rank") <= phrases)
    return (strong.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= phrases)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in ``documents``."""
    return find_collocations(table(spark, tables_dir, "documents"))
