"""Language identification by cross-parsing against suffix automata.

For every language, a suffix automaton of sample text knows all its
substrings. A text is parsed from left to right into the longest phrases that
occur in the sample; a phrase costs a pointer into the sample, log2 of its
length in bits. The language whose phrases cost least wins.

All automata stand in one transition table. A text is cut into segments of
equal length, and numpy advances every segment in every language by one byte
at a time, so long and short texts cost the same per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.samples import hashed_sample
from stationflow.llm.word_arrays import folded_bytes, text_slices
from stationflow.session import table

#: Documents and bytes of sample text for each language.
SAMPLE_ROWS = 200
SAMPLE_BYTES = 40_000
SEGMENT = 256
UNKNOWN = "und"


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the least automaton that accepts every substring; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for sign in sample:
        state = len(moves)
        moves.append({}), link.append(0), length.append(length[last] + 1)
        at = last
        while at >= 0 and sign not in moves[at]:
            moves[at][sign] = state
            at = link[at]
        if at >= 0:
            target = moves[at][sign]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                twin = len(moves)
                moves.append(dict(moves[target])), link.append(link[target]), length.append(length[at] + 1)
                while at >= 0 and moves[at].get(sign) == target:
                    moves[at][sign] = twin
                    at = link[at]
                link[target] = link[state] = twin
        last = state
    return moves


class CrossParser:
    """Counts the phrases of texts in each language of ``samples`` (language to text)."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        folded = {k: folded_bytes(pa.array([samples[k]]))[0] for k in self.languages}
        signs = np.unique(np.concatenate([np.zeros(0, np.uint8), *folded.values()]))
        # One more column for signs that no sample has, and one that pads segments.
        self.width = len(signs) + 2
        self.codes = np.full(256, len(signs), dtype=np.int32)
        self.codes[signs] = np.arange(len(signs))
        rows, self.starts, self.cost, base = [], [], [], 0
        for language in self.languages:
            moves = suffix_automaton(folded[language].tobytes())
            part = np.full((len(moves), self.width), -1, dtype=np.int64)
            for state, out in enumerate(moves):
                for sign, target in out.items():
                    part[state, self.codes[sign]] = (base + target) * self.width
            # Where no longer phrase exists, the next one begins with this sign: the complement marks that.
            fresh = np.where(part[0] < 0, base * self.width, part[0])
            part = np.where(part < 0, ~fresh, part)
            part[:, -1] = (base + np.arange(len(moves))) * self.width
            rows.append(part.astype(np.int32))
            self.starts.append(base * self.width)
            self.cost.append(np.log2(max(2, len(folded[language]))))
            base += len(moves)
        self.table = np.concatenate(rows).ravel() if rows else np.zeros(0, np.int32)
        self.starts, self.cost = np.array(self.starts, dtype=np.int32), np.array(self.cost)

    def phrase_bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits a text costs in each language, and its folded length."""
        data, bounds = folded_bytes(texts)
        sizes = np.diff(bounds)
        segments = -(-sizes // SEGMENT)
        text_of = np.repeat(np.arange(len(sizes)), segments)
        place = np.arange(len(text_of)) - np.repeat(np.cumsum(segments) - segments, segments)
        begins = bounds[:-1][text_of] + place * SEGMENT
        spans = np.minimum(SEGMENT, bounds[1:][text_of] - begins)
        signs = np.full((len(text_of), SEGMENT), self.width - 1, dtype=np.int32)
        signs[np.arange(SEGMENT) < spans[:, None]] = self.codes[data]
        steps = np.ascontiguousarray(signs.T)
        state = np.repeat(self.starts[:, None], len(text_of), axis=1)
        ended = np.zeros_like(state)
        for sign in steps:
            state += sign
            state = self.table.take(state)
            new = state >> 31
            ended -= new
            state ^= new
        bits = np.zeros((len(sizes), len(self.languages)))
        for k, cost in enumerate(self.cost):
            bits[:, k] = np.bincount(text_of, weights=ended[k] + 1.0, minlength=len(sizes)) * cost
        return bits, sizes


def language_samples(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES) -> dict[str, str]:
    """Sample text of every language in ``docs`` (``id, text, lang``).

    About ``sample_rows`` documents of a language, chosen by a hash of the id,
    share ``sample_bytes`` equally; what short texts leave goes to the longer
    ones. Rows without a text, a language or an id are left out.
    """
    known = docs.filter("text is not null and lang is not null and id is not null")
    rows = hashed_sample(known.select("id", "lang"), sample_rows, by="lang").select("id")
    texts = (known.join(F.broadcast(rows.distinct()), "id")
             .select("lang", F.xxhash64("id").alias("h"), F.substring("text", 1, sample_bytes).alias("text"))
             .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct(F.length("text").alias("size"), "h", "text"))).alias("rows"))
             # From the shortest text on, each takes its share of the room that is left.
             .select("lang", F.expr(f"""aggregate(rows, named_struct('sample', '', 'n', size(rows)), (s, x) -> named_struct(
                 'sample', concat(s.sample, substring(x.text, 1, int(({sample_bytes} - length(s.sample)) / s.n) - 1), '\\n'),
                 'n', s.n - 1), s -> s.sample)""").alias("sample")))
    return {r["lang"]: r["sample"] for r in texts.collect()}


def learn_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES) -> CrossParser:
    """Parser for the languages in ``docs`` (``id, text, lang``), from their :func:`language_samples`."""
    return CrossParser(language_samples(docs, sample_rows, sample_bytes))


def identify_languages(docs: DataFrame, parser: CrossParser) -> DataFrame:
    """``id, language, score`` for every row of ``docs`` (``id, text``).

    The score is the winner's share when every language weighs 2 to the power
    of minus its bits per ten signs, between 0 and 1. A text that is null or
    has no letter is ``und`` with score 0, and so is every text when no
    language was learned. Equal costs go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = shared.value
        names = np.array([*parser.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = part.column("text")
                bits, sizes = parser.phrase_bits(texts)
                readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                if parser.languages:
                    best = bits.argmin(axis=1)
                    rate = (bits - bits.min(axis=1, keepdims=True)) * 10 / np.maximum(sizes, 1)[:, None]
                    score = 1 / np.exp2(-rate).sum(axis=1)
                else:
                    best, score = np.zeros(len(sizes), dtype=int), np.zeros(len(sizes))
                    readable[:] = False
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names[np.where(readable, best, -1)], pa.string()),
                     pa.array(np.where(readable, score, 0.0))], ["id", "language", "score"])
    return docs.select("id", "text").mapInArrow(run, "id long, language string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document.

    Learns from four fifths of ``documents`` by a checksum of the id; the
    others are ``held_out``. Returns ``doc_id, held_out, lang_pred, score``.
    """
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text", "lang")
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 0
    parser = learn_languages(docs.filter(~held_out))
    return (identify_languages(docs, parser)
            .select(F.col("id").alias("doc_id"), held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score"))
