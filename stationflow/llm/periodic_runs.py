"""Stretches of text that repeat a few words over and over.

A run is a stretch of consecutive words in which words one period apart are equal
and which no neighbouring word extends. Runs are found with a dictionary of basic
factors: for each power of two, every stretch of that many words gets a name, made
of the names of its halves, and equal stretches share a name. Where a stretch of
L words recurs within twice its length, at a distance d of no more than L, its
occurrences form an arithmetic progression, and d is a period.

Each run is met once, at the power of two L with L/2 < d <= L. There the words of
the run, but for its last d + L - 1, all begin a factor that next recurs exactly d
words on, while the words around the run do not. So a progression extends to the
ends of its run, and no run is proposed twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.word_arrays import text_bytes, text_slices, word_spans

LEAST_WORDS = 6
LEAST_CYCLES = 4
FOUND = "id long, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def runs_of(words: np.ndarray, texts: np.ndarray, least_words: int = LEAST_WORDS,
            least_cycles: int = LEAST_CYCLES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs, by start and then period.

    ``words`` are numbers, equal for equal words, and ``texts`` says which text
    each is in; no run spans two texts.
    """
    at = np.arange(len(words))
    names = words.astype(np.int64) + texts.astype(np.int64) * (int(words.max(initial=0)) + 1)
    found = []
    size = 1
    while len(at):
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
        gap = np.zeros(len(at), dtype=np.int64)
        gap[order[:-1][same]] = (at[order[1:]] - at[order[:-1]])[same]

        near = np.flatnonzero((2 * gap > size) & (gap <= size))
        first = np.ones(len(near), dtype=bool)
        first[1:] = (np.diff(at[near]) != 1) | (np.diff(gap[near]) != 0)
        heads = np.flatnonzero(first)
        members = np.diff(np.append(heads, len(near)))
        found.append((at[near[heads]], members - 1 + size + gap[near[heads]], gap[near[heads]]))

        # Only factors that recur can be halves of longer ones that do.
        recurs = np.zeros(len(at), dtype=bool)
        recurs[1:] |= same
        recurs[:-1] |= same
        rank = np.full(len(words), -1, dtype=np.int64)
        rank[at[order]] = np.where(recurs, np.cumsum(np.append(True, ~same)), -1)
        begins = at[(rank[at] >= 0) & (at + size < len(words))]
        begins = begins[(rank[begins + size] >= 0) & (texts[begins] == texts[np.minimum(begins + 2 * size, len(words)) - 1])
                        & (begins + 2 * size <= len(words))]
        names = rank[begins] * (len(words) + 1) + rank[begins + size]
        at, size = begins, 2 * size
    starts, lengths, periods = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    long = lengths >= np.maximum(least_words, least_cycles * periods)
    order = np.lexsort((periods[long], starts[long]))
    return starts[long][order], lengths[long][order], periods[long][order]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _search(least_words: int, least_cycles: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                begins, first = word_spans(data, bounds)
                space = np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
                letters = np.concatenate([[0], np.cumsum(~space)])
                upto = np.append(begins[1:], len(data))
                sizes = letters[upto] - letters[begins]
                words = pa.Array.from_buffers(pa.large_binary(), len(begins), [
                    None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)), pa.py_buffer(data[~space])])
                texts = np.repeat(np.arange(len(part)), np.diff(first))
                numbers = pc.dictionary_encode(words).indices.to_numpy()
                starts, lengths, periods = runs_of(numbers, texts, least_words, least_cycles)

                copies = np.zeros(len(begins) + 1, dtype=np.int64)
                np.add.at(copies, starts + periods, 1)
                np.add.at(copies, starts + lengths, -1)
                kept = np.flatnonzero(np.cumsum(copies[:-1]) == 0)
                last = np.ones(len(kept), dtype=bool)
                last[:-1] = np.diff(texts[kept]) != 0
                # Every kept word with one space after it, but for the last of a text.
                taken = sizes[kept] + ~last
                text = np.full(taken.sum(), 0x20, dtype=np.uint8)
                text[_ranges(np.cumsum(taken) - taken, sizes[kept])] = data[_ranges(begins[kept], sizes[kept])]
                ends = np.concatenate([[0], np.cumsum(taken)])[np.searchsorted(texts[kept], np.arange(len(part) + 1))]

                owner = texts[starts] if len(starts) else starts
                spans = pa.StructArray.from_arrays([pa.array(starts - first[owner]), pa.array(lengths), pa.array(periods)],
                                                   ["start", "length", "period"])
                cuts = pa.array(np.searchsorted(owner, np.arange(len(part) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.ListArray.from_arrays(cuts, spans),
                    pa.Array.from_buffers(pa.string(), len(part), [
                        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)])], ["id", "runs", "collapsed"])
    return run


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS,
              least_cycles: int = LEAST_CYCLES) -> DataFrame:
    """``id, runs, collapsed`` for every row of ``docs``.

    ``runs`` holds start (a word's number, from 0), length and period of each run
    of at least ``least_words`` words and ``least_cycles`` periods, by start and
    then period. ``collapsed`` is the text with the first period of every run only,
    its words joined by one space. Upper and lower case differ. A null, empty or
    blank text has no runs and collapses to an empty one. Repeated rows, and rows
    without an id, are treated alike; an empty table gives an empty result, and
    other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_search(least_words, least_cycles), FOUND)


def run_summary(found: DataFrame) -> DataFrame:
    """A row for each of :func:`find_runs`: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then that of the shortest period.
    A text without runs has nulls for the longest one.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    return (found.withColumn("longest", longest).select(
        "id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
