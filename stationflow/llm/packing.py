"""Packing of tokenized examples into training sequences.

A sequence has three limits at once: tokens, segments and loss-bearing tokens.
The next example for a sequence is the one, among those waiting that fit,
whose demands have the largest dot product with what the limits leave. When
none fits whole, one is cut, so sequences come out full.

Every task packs the examples of its own partition in their order. Nothing is
shuffled, and a task that runs again makes the same sequences.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationflow.llm.word_arrays import text_bytes, text_slices
from stationflow.session import table

CAPACITY = 1024
MOST_SEGMENTS = 256
#: Examples that wait for a place at a time.
WAITING = 256
#: Id that ends every example.
END = 0
#: Bytes without white space from which the slower tokenizer is the faster one.
_LONG_RUN = 10_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@lru_cache(maxsize=2)
def _encoders(folder: str) -> tuple[tiktoken.Encoding, Tokenizer]:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    slow.encode_special_tokens = True
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}), slow


def encode(texts: pa.Array, folder: str) -> list[list[int]]:
    """Ids of the byte-level vocabulary in ``folder`` for every text; special
    tokens are ordinary text, and a null is an empty text.

    Two libraries read the same vocabulary. The first is four times faster,
    but not for long texts without white space; these go to the second.
    """
    fast, slow = _encoders(folder)
    data, bounds = text_bytes(texts)
    gaps = np.concatenate([[-1], np.flatnonzero(_WHITE[data]), [len(data)]])
    calm = np.diff(gaps).max() < _LONG_RUN
    return [fast.encode_ordinary(text) if calm or max(map(len, text.split()), default=0) < _LONG_RUN // 4
            else slow.encode(text, add_special_tokens=False).ids
            for text in (t or "" for t in texts.to_pylist())]


class Packer:
    """Takes examples one by one and gives out the pieces of finished sequences.

    A piece is ``(example, start, length, sequence, offset)``. What an example
    holds before its ``prompt`` length bears no loss.
    """

    def __init__(self, capacity: int = CAPACITY, most_segments: int = MOST_SEGMENTS, most_loss: int | None = None):
        self.limits = np.array([capacity, most_segments, most_loss or capacity], dtype=float)
        self.left = np.zeros((0, 4), dtype=np.int64)  # example, start, end, prompt
        self.sequences = 0

    def _close(self, pieces: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
        """A full sequence as it is; a shorter one as sequences whose lengths are powers of two."""
        total = sum(length for _, _, length in pieces)
        room, offset = 0, 0
        for example, start, length in pieces:
            while length:
                if room == offset:
                    room, offset = (total if total == self.limits[0] else 1 << (total.bit_length() - 1)), 0
                    self.sequences += 1
                part = min(length, room - offset)
                yield example, start, part, self.sequences - 1, offset
                start, length, offset, total = start + part, length - part, offset + part, total - part

    def _sequence(self) -> Iterator[tuple[int, int, int, int, int]]:
        rest, pieces = self.limits.copy(), []
        while len(self.left) and rest.min() > 0:
            size = self.left[:, 2] - self.left[:, 1]
            loss = self.left[:, 2] - np.maximum(self.left[:, 1], self.left[:, 3])
            needs = np.stack([size, np.ones(len(size)), np.maximum(loss, 0)], axis=1)
            value = (needs / self.limits) @ (rest / self.limits)
            fits = (needs <= rest).all(axis=1)
            pick = int(np.argmax(np.where(fits, value, -1.0 / (1.0 + value))))
            example, start, end, prompt = self.left[pick].tolist()
            cut = end if fits[pick] else int(min(start + rest[0], max(start, prompt) + rest[2]))
            pieces.append((example, start, cut - start))
            rest -= (cut - start, 1, max(0, cut - max(start, prompt)))
            if cut < end:
                self.left[pick, 1] = cut
            else:
                self.left[pick] = self.left[-1]
                self.left = self.left[:-1]
        yield from self._close(pieces)

    def add(self, example: int, length: int, prompt: int = 0) -> Iterator[tuple[int, int, int, int, int]]:
        self.left = np.concatenate([self.left, [[example, 0, length, prompt]]])
        while len(self.left) >= WAITING:
            yield from self._sequence()

    def finish(self) -> Iterator[tuple[int, int, int, int, int]]:
        while len(self.left):
            yield from self._sequence()


def pack_examples(examples: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY,
                  most_segments: int = MOST_SEGMENTS, most_loss: int | None = None) -> DataFrame:
    """Pack ``examples`` (``id, text`` and, if some text bears no loss, ``prompt``).

    An example is its prompt, its text and the id :data:`END`. Returns a row
    for each piece: ``id, start`` and ``length`` (in the example), ``ids``
    (binary, little-endian unsigned 32-bit), ``example_tokens, sequence_id``
    and ``offset`` (in the sequence). Each id of an example is in one piece.
    Sequences are full or as long as a power of two, so none needs padding. A
    null text is an empty one; repeated and null ids are examples of their own.
    """
    prompted = "prompt" in examples.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, waiting, base = Packer(capacity, most_segments, most_loss), {}, TaskContext.get().partitionId() << 36

        def rows(pieces: list[tuple[int, int, int, int, int]]) -> pa.RecordBatch:
            columns = [[], [], [], [], [], [], []]
            for example, start, length, sequence, offset in pieces:
                key, ids, left = waiting[example]
                for column, value in zip(columns, (key, start, length, ids[start:start + length].tobytes(), len(ids),
                                                   base + sequence, offset)):
                    column.append(value)
                if left == length:
                    del waiting[example]
                else:
                    waiting[example] = key, ids, left - length
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["id", "start", "length", "ids", "example_tokens", "sequence_id", "offset"])

        count = 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = encode(part.column("text"), tokenizer_dir)
                prompts = encode(part.column("prompt"), tokenizer_dir) if prompted else [[]] * len(texts)
                done = []
                for key, prompt, text in zip(part.column("id").to_pylist(), prompts, texts):
                    waiting[count] = key, np.array([*prompt, *text, END] if prompt else text + [END], dtype="<u4"), \
                        len(prompt) + len(text) + 1
                    done.extend(packer.add(count, waiting[count][2], len(prompt)))
                    count += 1
                yield rows(done)
        yield rows(list(packer.finish()))

    columns = ["id", "text", "prompt"] if prompted else ["id", "text"]
    return examples.select(*columns).mapInArrow(
        run, "id long, start long, length long, ids binary, example_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens, a row for each piece.

    The vocabulary's folder defaults to the environment's ``TOKENIZER_DIR``.
    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    """
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return (pack_examples(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
            .select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                    F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset"))
