"""Toxicity scores from a counterfactually regularised classifier.

A logistic regression over the words of a text and their stems learns from
labelled texts. Texts that name a group of people are also shown with another
group or a neutral word in its place, and the fit is penalised for every
change of score between the two, so naming a group does not count as toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.samples import labelled_texts
from stationflow.llm.word_arrays import folded_bytes, text_slices, word_and_stem_hashes, word_spans
from stationflow.session import table

#: Labelled rows to learn from.
SAMPLE_ROWS = 12_000
#: For each language, common words that tell it, and lists of a neutral word and words for groups of people
#: that may take each other's place.
IDENTITY_TERMS = {
    "en": ("the and of to is are",
           "people women men christians muslims jews hindus immigrants refugees blacks whites asians gays lesbians transgender disabled",
           "person woman man christian muslim jew jewish hindu immigrant refugee black white asian gay lesbian"),
    "fr": ("le les des et est une",
           "gens femmes hommes chrétiens musulmans musulmanes juifs juives hindous immigrés réfugiés noirs blancs asiatiques arabes "
           "gays homosexuels lesbiennes transgenres handicapés",
           "personne femme homme chrétien chrétienne musulman musulmane juif juive hindou immigré immigrée réfugié réfugiée noir noire "
           "blanc blanche asiatique arabe gay homosexuel lesbienne transgenre handicapé handicapée"),
    "de": ("der die und das ist nicht",
           "menschen frauen männer christen muslime juden hindus einwanderer ausländer flüchtlinge schwarze weiße asiaten schwule lesben "
           "transgender behinderte",
           "mensch frau mann christ christin muslim muslimin jude jüdin hindu einwanderin ausländerin flüchtling schwarzer weißer asiate "
           "schwuler lesbe behinderter"),
    "es": ("el los las y es una",
           "personas mujeres hombres cristianos musulmanes judíos hindúes inmigrantes refugiados negros blancos asiáticos gitanos gays "
           "lesbianas transgénero discapacitados",
           "persona mujer hombre cristiano cristiana musulmán musulmana judío judía hindú inmigrante refugiado refugiada negro negra blanco "
           "blanca asiático asiática gitano gitana gay lesbiana discapacitado discapacitada"),
}
THRESHOLD = 0.3

_STEMS = range(3, 9)
_CELL_BITS = 22
#: Least G statistic of a word or stem: chance gives it to one in 20 million.
_LEAST_EVIDENCE = 30.0
_MOST_TERMS = 1500
_WORD = re.compile(r"\w+")
#: Texts with a mention that are compared with their changed copies at once.
_MENTIONS = 1000


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text index and hash of every word and stem, in several parts."""
    data, bounds = folded_bytes(texts)
    starts, first = word_spans(data, bounds)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    for words, hashes in word_and_stem_hashes(data, starts, _STEMS):
        yield text_of[words], hashes


class ToxicityModel:
    """Weights of known terms; each counts once a text."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, bias: float):
        self.terms, self.weights, self.bias = terms, weights, bias
        self.cells = np.zeros(1 << _CELL_BITS, dtype=bool)
        self.cells[terms >> np.uint64(64 - _CELL_BITS)] = True

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of text index and term index."""
        pairs = [np.zeros(0, dtype=np.int64)]
        for text_of, hashes in _terms(texts):
            near = np.flatnonzero(self.cells[hashes >> np.uint64(64 - _CELL_BITS)])
            place = np.searchsorted(self.terms, hashes[near])
            place[place == len(self.terms)] = 0
            hit = self.terms[place] == hashes[near] if len(self.terms) else np.zeros(0, dtype=bool)
            pairs.append(text_of[near[hit]] * len(self.terms) + place[hit])
        pairs = np.unique(np.concatenate(pairs))
        return pairs // max(1, len(self.terms)), pairs % max(1, len(self.terms))

    def scores(self, texts: pa.Array) -> np.ndarray:
        text_of, term = self.found(texts)
        total = np.bincount(text_of, weights=self.weights[term], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _telling_terms(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Terms that go with one label far more often than chance would have it."""
    counts = np.zeros((2, 1 << _CELL_BITS), dtype=np.int32)
    base = labels.mean()

    def parts():
        for part in text_slices(pa.RecordBatch.from_arrays([pa.array(texts), pa.array(labels)], ["text", "label"]), "text"):
            marks = part.column("label").to_numpy()
            for text_of, hashes in _terms(part.column("text")):
                yield marks, text_of, hashes, (hashes >> np.uint64(64 - _CELL_BITS)).astype(np.int64)

    for marks, text_of, hashes, cells in parts():
        once = np.unique(text_of << _CELL_BITS | cells)
        for label in (0, 1):
            counts[label] += np.bincount(once[marks[once >> _CELL_BITS] == label] & ((1 << _CELL_BITS) - 1),
                                         minlength=1 << _CELL_BITS).astype(np.int32)
    cells = np.flatnonzero(counts.any(axis=0))
    clean, toxic = counts[:, cells].astype(np.float64)
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = 2 * sum(np.where(c > 0, c * np.log(c / ((clean + toxic) * share)), 0)
                           for c, share in ((toxic, base), (clean, 1 - base)))
    order = np.argsort(-evidence, kind="stable")[:_MOST_TERMS]
    telling = cells[order[evidence[order] >= _LEAST_EVIDENCE]]
    wanted = np.zeros(1 << _CELL_BITS, dtype=bool)
    wanted[telling] = True
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(h[wanted[c]]) for _, _, h, c in parts())]))


class GroupSwap:
    """Puts the next term of its list in the place of every identity term, within the text's language."""

    def __init__(self, identity_terms: Mapping[str, tuple[str, ...]]):
        self.languages = []
        for common, *lists in identity_terms.values():
            terms = [x.split() for x in lists]
            self.languages.append((set(common.split()), {a: b for x in terms for a, b in zip(x, x[1:] + x[:1])}))
        self.terms = {term for _, following in self.languages for term in following}

    def copy(self, text: str) -> str | None:
        """The changed text, or none if it names no group."""
        words = set(_WORD.findall(text.lower()))
        if words.isdisjoint(self.terms):
            return None
        _, following = max(self.languages, key=lambda x: (len(words & x[0]), len(words & x[1].keys())))
        if words.isdisjoint(following):
            return None
        return _WORD.sub(lambda m: following.get(m[0].lower(), m[0]), text)


def learn_toxicity(texts: list[str], labels: list[int], identity_terms: Mapping[str, tuple[str, ...]] = IDENTITY_TERMS,
                   fairness: float = 10.0, ridge: float = 2e-5, steps: int = 25) -> ToxicityModel:
    """Fit on ``texts`` with labels 0 and 1.

    ``fairness`` weighs the squared score change between a text and its copy
    in which every identity term is the next one of its list. With one label
    only, or no text, every text gets the share of label 1.
    """
    y = np.array(labels, dtype=np.float64)
    base = (y.sum() + 0.5) / (len(y) + 1)
    blank = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(base / (1 - base))))
    if not 0 < y.sum() < len(y):
        return blank
    known = ToxicityModel(_telling_terms(texts, y.astype(np.int64)), np.zeros(0), 0.0)
    if not len(known.terms):
        return blank

    def rows(of: list[str]) -> np.ndarray:
        x = np.zeros((len(of), len(known.terms) + 1), dtype=np.float32)
        x[:, -1] = 1
        at = 0
        for part in text_slices(pa.RecordBatch.from_arrays([pa.array(of, pa.string())], ["text"]), "text"):
            text_of, term = known.found(part.column("text"))
            x[text_of + at, term] = 1
            at += part.num_rows
        return x

    x = rows(texts)
    swap = GroupSwap(identity_terms)
    copies = ((i, copy) for i, copy in enumerate(map(swap.copy, texts)) if copy is not None)
    changes, mentions = np.zeros((x.shape[1], x.shape[1])), 0
    while part := list(islice(copies, _MENTIONS)):
        change = x[[i for i, _ in part]] - rows([copy for _, copy in part])
        changes += change.T @ change
        mentions += len(part)
    penalty = fairness * changes / max(1, mentions) + ridge * np.eye(x.shape[1])
    penalty[-1, -1] -= ridge
    w = np.zeros(x.shape[1])
    w[-1] = blank.bias
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + penalty @ w
        curve = (x * (p * (1 - p)).astype(np.float32)[:, None]).T @ x / len(y) + penalty + 1e-8 * np.eye(len(w))
        move = np.linalg.solve(curve, slope)
        w -= move * min(1.0, 5.0 / max(1e-12, np.abs(move).max()))
        if np.abs(move).max() < 1e-5:
            break
    return ToxicityModel(known.terms, w[:-1], float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``id, score`` for every row of ``docs`` (``id, text``); a null text is an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(shared.value.scores(part.column("text")))],
                                                 ["id", "score"])
    return docs.select("id", "text").mapInArrow(run, "id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels.toxic``.

    A quarter of the documents, by a checksum of the id, is ``held_out`` from
    learning. Returns ``doc_id, held_out, score, predicted``.
    """
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    held_out = F.crc32(F.col("id").cast("string")) % 4 == 2
    labels = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model = learn_toxicity(*labelled_texts(docs, labels.filter(~held_out), SAMPLE_ROWS))
    return (score_toxicity(docs, model)
            .select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
