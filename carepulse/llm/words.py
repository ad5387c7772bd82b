"""Words and word n-grams of Arrow text columns as 64-bit fingerprints, computed for a whole batch at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
Fingerprints depend on nothing but the word, so every worker and every run computes the same ones. Two different
n-grams share a fingerprint with a probability of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; keeps the work arrays at a few dozen MB however long a text is.
CHUNK_BYTES = 1 << 20

#: Text of a batch worked on at a time, so little that its work arrays stay in the cache; a longer text is worked on alone.
PIECE_BYTES = 1 << 19

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWERED_CODES = _BYTE_CODES.copy()
_LOWERED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Words:
    """Words of a batch of texts: `bounds[i]:bounds[i + 1]` are those of text i, `starts` and `ends` their bytes in `data`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit code."""
    codes = (codes ^ (codes >> np.uint64(32))) * _STEP
    codes = (codes ^ (codes >> np.uint64(29))) * _PLACE
    return codes ^ (codes >> np.uint64(32))


def pieces(batches: Iterable[pa.RecordBatch], most: int = PIECE_BYTES, texts: tuple[str, ...] = ("text",)) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most `most` bytes of text, so that work arrays stay small however long texts are."""
    for batch in batches:
        ends = np.cumsum(sum(pc.fill_null(pc.binary_length(batch.column(x)), 0).to_numpy().astype(np.int64) for x in texts))
        first = 0
        while first < len(batch):
            done = ends[first - 1] if first else 0
            upto = max(first + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(first, upto - first)
            first = upto


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array) -> Words:
    """Where the words of each text lie."""
    data, cuts = text_bytes(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SEPARATOR[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] |= inside[cuts]  # a word never runs on into the next text
    starts = np.flatnonzero(begins)
    closes = inside[:-1].copy()
    closes &= ~inside[1:] | begins[1:]
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, cuts))


def word_codes(words: Words, lower: bool = False) -> np.ndarray:
    """A fingerprint for each word; `lower` treats A-Z as a-z."""
    table = _LOWERED_CODES if lower else _BYTE_CODES
    lengths = words.ends - words.starts
    codes = np.empty(len(lengths), dtype=np.uint64)
    places = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, _PLACE, dtype=np.uint64))
    done = 0
    while done < len(lengths):
        upto = max(done + 1, int(np.searchsorted(words.ends, words.starts[done] + CHUNK_BYTES, side="right")))
        own = lengths[done:upto]
        firsts = np.cumsum(own) - own
        place = np.arange(int(own.sum())) - np.repeat(firsts, own)
        value = table[words.data[place + np.repeat(words.starts[done:upto], own)]] * places[place]
        codes[done:upto] = np.add.reduceat(value, firsts)
        done = upto
    return mixed(codes)


def ngram_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """A fingerprint for each run of n codes, in order; runs may reach over texts, which the caller sorts out."""
    if len(codes) < n:
        return np.zeros(0, dtype=np.uint64)
    count = len(codes) - n + 1
    rolled = codes[:count].copy()
    for shift in range(1, n):
        rolled *= _STEP
        rolled += codes[shift : shift + count]
    return mixed(rolled + np.uint64(n))
