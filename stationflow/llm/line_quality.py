"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. The field weighs features of the line and
of the lines before and after it, and how good and bad lines follow each
other. The forward-backward marginals of "good", weighted by line length, are
the quality of the document.

With two labels a message is one number, the log odds of good against bad, so
a batch of texts is worked through as arrays: all first lines, all second
lines, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.samples import labelled_texts
from stationflow.llm.word_arrays import text_bytes, text_slices, word_hashes, word_spans
from stationflow.session import table

#: Labelled rows to learn from.
SAMPLE_ROWS = 4_000
THRESHOLD = 0.3

_UPPER, _LOWER, _DIGIT, _SYMBOL, _STOP, _BAR, _SHOUT = range(7)
_KINDS = np.zeros((7, 256), dtype=bool)
for _kind, _signs in ((_UPPER, bytes(range(0x41, 0x5B))), (_LOWER, bytes(range(0x61, 0x7B))), (_DIGIT, b"0123456789"),
                      (_SYMBOL, b"#*$%&<>{}\\^~=_@"), (_STOP, b".,;:?"), (_BAR, b"|"), (_SHOUT, b"!")):
    _KINDS[_kind, list(_signs)] = True


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, the bytes of each, and the first line of each text.

    Every text has a line, if an empty one. Shares lie between 0 and 1; what
    has no bound is a logarithm.
    """
    data, bounds = text_bytes(texts)
    feeds = np.flatnonzero(data == 0x0A)
    text_of_feed = np.searchsorted(bounds, feeds, side="right") - 1
    first = np.arange(len(texts) + 1) + np.searchsorted(feeds, bounds)
    begins = np.zeros(first[-1], dtype=np.int64)
    begins[first[:-1]] = bounds[:-1]
    begins[np.arange(len(feeds)) + text_of_feed + 1] = feeds + 1
    ends = np.append(begins[1:], len(data))
    size = np.maximum(ends - begins, 0)

    starts, _ = word_spans(data, bounds)
    words = word_hashes(data, starts)
    word_first = np.searchsorted(starts, np.append(begins, len(data)))
    n_words = np.diff(word_first)
    line_of = np.repeat(np.arange(len(begins)), n_words)
    repeats = np.zeros(len(words), dtype=bool)
    repeats[1:] = (words[1:] == words[:-1]) & (line_of[1:] == line_of[:-1])
    order = np.lexsort((words, line_of))
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[order][1:] == words[order][:-1]) & (line_of[order][1:] == line_of[order][:-1])

    def per_line(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks)])
        return total[at[1:]] - total[at[:-1]]

    cuts = np.append(begins, len(data))
    shares = [per_line(kind[data], cuts) / np.maximum(size, 1) for kind in _KINDS]
    letters = np.maximum(shares[_UPPER] + shares[_LOWER], 1e-9)
    some = np.maximum(n_words, 1)
    columns = [np.ones(len(begins)), shares[_UPPER] / letters, shares[_DIGIT], 4 * shares[_SYMBOL], 4 * shares[_STOP],
               8 * shares[_BAR], 8 * shares[_SHOUT], per_line(repeats, word_first) / some, per_line(again, word_first) / some,
               np.log1p(n_words) / 5, np.log1p(size / some) / 3, (n_words == 0).astype(float), (n_words < 4).astype(float)]
    return np.stack(columns, axis=1), size, first


def _with_neighbours(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Features of each line, the one before and the one after; none beyond the text."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([x, before, after], axis=1)


class LineField:
    """Weights of line features and of label pairs (from bad or good, to bad or good)."""

    def __init__(self, width: int):
        self.weights, self.pairs = np.zeros(width), np.zeros((2, 2))

    def marginals(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of good for every line, and expected label pairs (2 x 2)."""
        own, t = x @ self.weights, self.pairs
        lines = np.diff(first)
        order = np.argsort(-lines, kind="stable")
        longer = np.searchsorted(-lines[order], -np.arange(lines.max(initial=0)), side="left")
        ahead, back = own.copy(), np.zeros_like(own)
        for k in range(1, len(longer)):
            at = first[:-1][order[:longer[k]]] + k
            m = ahead[at - 1]
            ahead[at] += np.logaddexp(m + t[1, 1], t[0, 1]) - np.logaddexp(m + t[1, 0], t[0, 0])
        for k in range(len(longer) - 1, 0, -1):
            at = first[:-1][order[:longer[k]]] + k
            m = own[at] + back[at]
            back[at - 1] = np.logaddexp(m + t[1, 1], t[1, 0]) - np.logaddexp(m + t[0, 1], t[0, 0])
        good = 1 / (1 + np.exp(-np.clip(ahead + back, -500, 500)))
        inner = np.ones(len(own), dtype=bool)
        inner[first[:-1]] = False
        at = np.flatnonzero(inner)
        left, right = ahead[at - 1], own[at] + back[at]
        joint = np.stack([np.full(len(at), t[0, 0]), right + t[0, 1], left + t[1, 0], left + right + t[1, 1]])
        joint = np.exp(joint - joint.max(axis=0, initial=-np.inf))
        return good, (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)

    def quality(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted chance of good lines in each text; 0 for a text without a word."""
        x, size, first = line_features(texts)
        good, _ = self.marginals(_with_neighbours(x, first), first)
        weight = np.where(x[:, 11] == 0, size, 0).astype(float)
        total = np.add.reduceat(weight, first[:-1])
        return np.clip(np.add.reduceat(weight * good, first[:-1]) / np.maximum(total, 1), 0, 1)


def learn_line_field(texts: list[str], labels: list[int], steps: int = 300, rate: float = 0.1,
                     ridge: float = 1e-4) -> LineField:
    """Fit by gradient ascent; the lines of a document take its label (1 is good).

    Documents of either label weigh the same in all, and so do long and short
    ones of one label. Without texts all weights are 0 and every line has even
    chances.
    """
    parts = [line_features(p.column("text")) for p in
             text_slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"]), "text")]
    if not parts:
        return LineField(3 * line_features(pa.array([""]))[0].shape[1])
    shift = np.cumsum([0, *(len(p[0]) for p in parts)])
    first = np.concatenate([*(p[2][:-1] + s for p, s in zip(parts, shift)), shift[-1:]])
    x = _with_neighbours(np.concatenate([p[0] for p in parts]), first)
    y = np.repeat(np.array(labels, dtype=float), np.diff(first))
    inner = np.ones(len(y), dtype=bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    seen = np.array([[np.sum((y[at - 1] == a) & (y[at] == b)) for b in (0, 1)] for a in (0, 1)], dtype=float)
    share = y.mean()
    even = np.where(y == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) / len(y)
    field = LineField(x.shape[1])
    grade, spread = np.zeros(x.shape[1] + 4), np.zeros(x.shape[1] + 4)
    for step in range(1, steps + 1):
        good, expected = field.marginals(x, first)
        slope = np.concatenate([x.T @ ((y - good) * even) - ridge * field.weights,
                                ((seen - expected) / len(y) - ridge * field.pairs).ravel()])
        grade = 0.9 * grade + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        move = rate * (grade / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        field.weights += move[:-4]
        field.pairs += move[-4:].reshape(2, 2)
    return field


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``id, score`` for every row of ``docs`` (``id, text``); a null or blank text scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(shared.value.quality(part.column("text")))],
                                                 ["id", "score"])
    return docs.select("id", "text").mapInArrow(run, "id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from ``labels.quality``.

    A fifth of the documents, by a checksum of the id, is ``held_out`` from
    learning. Returns ``doc_id, held_out, score, predicted``.
    """
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 0
    labels = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    field = learn_line_field(*labelled_texts(docs, labels.filter(~held_out), SAMPLE_ROWS))
    return (score_quality(docs, field)
            .select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
