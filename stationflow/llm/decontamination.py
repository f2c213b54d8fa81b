"""Benchmark passages in training text, edited copies included.

Word n-grams of the benchmark items are counted over the whole corpus. The
rarest of every few neighbouring n-grams are an item's seeds: any copied run
that long holds one, however common its other phrases are. Where a text holds
a seed, Smith-Waterman alignment compares the item with the words around it.

The items are the stated query set: they go to every task in blocks of
bounded size, and each text is read where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.word_arrays import folded_bytes, gram_hashes, text_slices, word_hashes, word_spans
from stationflow.session import table

SEED_WORDS = 3
#: An n-gram is common, and no seed, when the corpus holds it more often than this for each of its
#: words, and more than so many times, besides what whole copies of the item account for.
COMMON_RATE, COMMON_COUNT = 2e-6, 50
#: Of so many neighbouring n-grams the rarest is a seed in any case.
SEED_WINDOW = 3
#: Least share of an item's words that an alignment must reproduce, net of edits.
LEAST_SIMILARITY = 0.5
#: Items in a block.
BLOCK_ITEMS = 20_000


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = folded_bytes(texts, digits=True)
    starts, first = word_spans(data, bounds)
    return word_hashes(data, starts), first


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word arrays (match 1, change or gap -1)
    and the end of that alignment in ``text``."""
    steps = np.arange(1, len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    best, end = 0, 0
    for word in item:
        open_row = np.maximum(np.maximum(row[:-1] + np.where(text == word, 1, -1), row[1:] - 1), 0)
        row[1:] = np.maximum(np.maximum.accumulate(open_row + steps) - steps, 0)
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


class Items:
    """Benchmark items as word hashes, with their n-grams."""

    def __init__(self, ids: list[int], texts: list[str]):
        words, first = _words(pa.array(texts, pa.string()))
        self.ids, self.words = ids, [words[a:b] for a, b in zip(first, first[1:])]
        self.grams = [gram_hashes(w, SEED_WORDS) for w in self.words]
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.grams]))

    def choose_seeds(self, counts: dict[int, int], corpus_words: int) -> None:
        """Keep every n-gram that is not common, and the rarest around each other one; ``counts`` are corpus counts by index in ``known``.

        An edit may break any of them, so each one left can find the copy. Whole copies
        hold all of an item's n-grams, so the rarest says how many there are at most.
        """
        often = np.zeros(len(self.known), dtype=np.int64)
        for index, count in counts.items():
            often[index] = count
        most = max(COMMON_COUNT, COMMON_RATE * corpus_words)
        seeds = [(np.zeros(0, np.uint64), np.zeros((0, 2), np.int64))]
        for item, grams in enumerate(self.grams):
            count = often[np.searchsorted(self.known, grams)]
            windows = range(max(1, len(grams) - SEED_WINDOW + 1)) if len(grams) else ()
            rarest = [a + int(count[a:a + SEED_WINDOW].argmin()) for a in windows]
            places = np.union1d(np.flatnonzero(count - count.min(initial=1 << 62) <= most), rarest).astype(np.int64)
            seeds.append((grams[places], np.column_stack([np.full(len(places), item), places])))
        hashes, places = (np.concatenate(x) for x in zip(*seeds))
        order = np.argsort(hashes, kind="stable")
        self.seeds, self.places = hashes[order], places[order]


def _members(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Indexes of ``values`` that occur in the sorted array ``known``."""
    if not len(known) or not len(values):
        return np.zeros(0, dtype=np.int64)
    cells = np.zeros(1 << 22, dtype=bool)
    cells[known >> np.uint64(42)] = True
    near = np.flatnonzero(cells[values >> np.uint64(42)])
    place = np.minimum(np.searchsorted(known, values[near]), len(known) - 1)
    return near[known[place] == values[near]]


def _matches(items: Items, words: np.ndarray, at: np.ndarray, grams: np.ndarray,
             least: float) -> Iterator[tuple[int, float, int, int]]:
    """Best match of each item in one text, whose seeds begin at the words ``at``."""
    low, high = (np.searchsorted(items.seeds, grams, side) for side in ("left", "right"))
    begins: dict[int, list[int]] = {}
    for position, a, b in zip(at.tolist(), low.tolist(), high.tolist()):
        for item, place in items.places[a:b].tolist():
            begins.setdefault(item, []).append(position - place)
    for item, shifts in begins.items():
        size, found = len(items.words[item]), (0, 0, 0)
        slack, covered = size // 4 + 2, -1
        for shift in sorted(shifts):
            if shift <= covered:
                continue
            a, covered = max(0, shift - slack), shift + slack
            region = words[a:shift + size + 2 * slack]
            score, end = align(items.words[item], region)
            if score > found[0]:
                _, length = align(items.words[item][::-1], region[:end][::-1])
                found = score, a + end - length, length
        if found[0] >= least * size:
            yield item, found[0] / size, found[1], found[2]


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """``id, item_id, similarity, first_word, n_words`` for every document that
    holds an item or a copy of it.

    ``docs``: ``id, text``; ``benchmark``: ``item_id, text``. Words are runs of
    letters and digits, without regard to case. ``similarity`` is the
    alignment's score for each word of the item. Null texts and items of fewer
    than :data:`SEED_WORDS` words match nothing; repeated rows each count.
    """
    spark = docs.sparkSession
    usable = benchmark.filter("text is not null").select("item_id", "text")
    blocks = max(1, -(-usable.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        rows = (usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                .orderBy("item_id", "text").collect())
        part = _contamination(docs, Items([r.item_id for r in rows], [r.text for r in rows]), least_similarity)
        found = part if found is None else found.union(part)
    return found


def _contamination(docs: DataFrame, items: Items, least: float) -> DataFrame:
    context = docs.sparkSession.sparkContext
    known = context.broadcast(items.known)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One more entry counts the words of the corpus.
        total = np.zeros(len(known.value) + 1, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                grams = gram_hashes(_words(part.column("text"))[0], SEED_WORDS)
                hits = np.searchsorted(known.value, grams[_members(grams, known.value)])
                total += np.bincount(hits, minlength=len(total))
                total[-1] += len(grams)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = docs.select("text").mapInArrow(tally, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    found = dict(counts.toPandas().itertuples(index=False, name=None))
    items.choose_seeds(found, found.pop(len(items.known), 0))
    shared = context.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, first = _words(part.column("text"))
                grams = gram_hashes(words, SEED_WORDS)
                at = _members(grams, items.seeds)
                text_of = np.searchsorted(first, at, side="right") - 1
                rows = []
                for text in np.unique(text_of).tolist():
                    own, begin = at[text_of == text], int(first[text])
                    for item, similarity, word, n in _matches(items, words[begin:first[text + 1]], own - begin, grams[own], least):
                        rows.append((part.column("id")[text].as_py(), items.ids[item], similarity, word, n))
                columns = list(zip(*rows)) or [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["id", "item_id", "similarity", "first_word", "n_words"])
    return docs.select("id", "text").mapInArrow(
        search, "id long, item_id long, similarity double, first_word long, n_words long")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of ``benchmark``.

    Returns ``doc_id, item_id, similarity, first_word, n_words``.
    """
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return find_contamination(docs, table(spark, tables_dir, "benchmark")).withColumnRenamed("id", "doc_id")
