"""Whole Arrow batches of text as numpy arrays of word hashes.

Words are runs of bytes other than space and the five ASCII control white
spaces; ``A``-``Z`` count as ``a``-``z``. Every text is read to its end, and a
batch is worked through in slices of bounded size, so memory does not depend
on how many texts a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LETTERS_AND_DIGITS = _LETTERS.copy()
_LETTERS_AND_DIGITS[0x30:0x3A] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer of SplitMix64: every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    codes[65:91] = codes[97:123]
    codes[_SPACES] = 0
    return codes


_CODES = _byte_codes()
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_ORDER = mix(np.arange(101, 165, dtype=np.uint64)) | np.uint64(1)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``max_bytes`` of text each; a
    longer text is a part of its own."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of ``texts`` and the offsets of each text in them.
    A null is an empty text."""
    texts = pc.fill_null(texts, "" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    texts = pa.concat_arrays([texts.cast(pa.large_binary())])
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def folded_bytes(texts: pa.Array, digits: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with every run of other signs than letters (and
    ``digits``) as one space."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    letter = (_LETTERS_AND_DIGITS if digits else _LETTERS)[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    kept = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, data, np.uint8(0x20))[keep], kept[bounds]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and for every text the index of its first
    word (one more entry closes the last text)."""
    word = ~_SPACES[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    begins[heads] = word[heads]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, bounds)


def _placed_codes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
    place = np.arange(int(starts[0]), len(data), dtype=np.int64) - np.repeat(starts, lengths)
    return _CODES[data[int(starts[0]):]] * powers[place]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word (polynomial over random byte codes)."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    return mix(np.add.reduceat(_placed_codes(data, starts, lengths), starts - starts[0]))


def word_and_stem_hashes(data: np.ndarray, starts: np.ndarray,
                         stems: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(word indexes, hashes)``: first of whole words, then of the first k
    bytes of every longer word for each k in ``stems``."""
    if not len(starts):
        return
    lengths = np.diff(np.append(starts, len(data)))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_placed_codes(data, starts, lengths))])
    begins = starts - starts[0]
    letters = np.add.reduceat((~_SPACES[data[starts[0]:]]).astype(np.int64), begins)
    yield np.arange(len(starts)), mix(total[begins + lengths] - total[begins])
    for k in stems:
        longer = np.flatnonzero(letters > k)
        yield longer, mix(total[begins[longer] + k] - total[begins[longer]] + np.uint64(k))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on, across text bounds too;
    empty with fewer than ``n`` words."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for k in range(n):
        out += words[k:len(words) - n + 1 + k] * _ORDER[k]
    return mix(out)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For every text, the sorted distinct hashes of its ``n``-word shingles.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    data, bounds = text_bytes(texts)
    starts, first = word_spans(data, bounds)
    words = word_hashes(data, starts)
    grams = gram_hashes(words, n)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= n:
            yield np.unique(grams[a:b - n + 1])
        elif b > a:
            yield mix(np.sum(words[a:b] * _ORDER[:b - a], keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, dtype=np.uint64)
