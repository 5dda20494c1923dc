"""Vectorised word and shingle hashes over Arrow text columns.

The text operators run these helpers inside Spark tasks.  Words are byte runs between
separator bytes, hashed to 64 bits with numpy over many documents at once; separators
are ASCII, so UTF-8 sequences are never split.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text and documents worked on at once; a longer document is taken alone, whole.
SLICE_BYTES = 1 << 19
SLICE_DOCUMENTS = 1024


def _byte_mask(codes) -> np.ndarray:
    mask = np.zeros(256, dtype=bool)
    mask[list(codes)] = True
    return mask


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = _byte_mask([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte but digits and lower-case letters.
NOT_ALPHANUMERIC = _byte_mask([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15 | 5)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 2**64))


class Texts(NamedTuple):
    """Lower-cased bytes of consecutive documents and where each one starts and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words in text order: 64-bit hash, document, first byte and end byte."""

    hashes: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column in runs of about `limit` bytes or SLICE_DOCUMENTS, A-Z lower-cased; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, first + SLICE_DOCUMENTS, len(column))
        yield Texts(first, ASCII_LOWER[data[bounds[first]:bounds[last]]],
                    bounds[first:last + 1] - bounds[first])
        first = last


def release_memory() -> None:
    """Gives memory that this Python worker no longer uses back to the system.

    Spark keeps workers for later tasks, and the C library keeps what they free.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


@lru_cache(maxsize=2)
def _powers(length: int, step: np.uint64) -> np.ndarray:
    table = np.full(length, step, dtype=np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def powers(length: int, step: np.uint64) -> np.ndarray:
    """`step ** i` modulo 2**64; a table is kept for what usual slices need."""
    usual = 2 * SLICE_BYTES
    return _powers(usual, step)[:length] if length <= usual else _powers.__wrapped__(length, step)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: Texts, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Every maximal run of bytes that are not `separators`, within its document."""
    inside = np.zeros(len(texts.data) + 1, dtype=bool)
    np.logical_not(separators[texts.data], out=inside[:-1])
    breaks = np.zeros(len(inside), dtype=bool)
    breaks[texts.bounds] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | breaks))
    ends = np.flatnonzero(before & (~inside | breaks))
    sums = np.zeros(len(inside), dtype=np.uint64)
    np.cumsum(_CODES[texts.data] * powers(len(texts.data), _STEP), out=sums[1:])
    back = powers(len(inside), _STEP_BACK)
    hashes = mixed((sums[ends] - sums[starts]) * back[starts])
    docs = np.searchsorted(texts.bounds, starts, "right") - 1
    return Words(hashes, docs, starts, ends)


@lru_cache(maxsize=64)
def hash_of(word: str) -> int:
    """Hash that `word_hashes` gives this (lower-case) word."""
    texts = next(text_slices(pa.array([word])))
    return int(word_hashes(texts, np.zeros(256, dtype=bool)).hashes[0])


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of `size` words; a shorter document is one shingle."""
    hashes, docs = words.hashes, words.docs
    factors = powers(size + 1, _STEP)[1:]
    n = len(hashes) - size + 1
    if n > 0:
        full = sum((hashes[j:n + j] * factors[j] for j in range(1, size)), hashes[:n] * factors[0])
        kept = docs[:n] == docs[size - 1:]
        found, owners = mixed(full[kept] + np.uint64(size)), docs[:n][kept]
    else:
        found, owners = np.empty(0, np.uint64), np.empty(0, docs.dtype)
    if len(docs):
        firsts = np.flatnonzero(np.diff(docs, prepend=-1))
        counts = np.diff(firsts, append=len(docs))
        short = [(docs[i], (hashes[i:i + c] * factors[:c]).sum(dtype=np.uint64) + np.uint64(c))
                 for i, c in zip(firsts[counts < size], counts[counts < size])]
        if short:
            owners = np.concatenate([owners, np.array([d for d, _ in short], dtype=docs.dtype)])
            found = np.concatenate([found, mixed(np.array([h for _, h in short], dtype=np.uint64))])
            order = np.argsort(owners, kind="stable")
            found, owners = found[order], owners[order]
    return found, owners


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Distinct shingle hashes of each document, ascending; empty without words."""
    found, owners = shingle_hashes(word_hashes(texts), size)
    edges = np.searchsorted(owners, np.arange(len(texts.bounds)))
    return [np.unique(found[a:b]) for a, b in zip(edges[:-1], edges[1:])]
