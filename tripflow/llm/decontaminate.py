"""Benchmark passages in training texts, found through spaced seeds.

A seed mask picks some of several consecutive words and ignores the others, so a passage
keeps matching seeds after words in it were replaced.  Benchmark seeds form a small table
that every task looks its texts up in; around each hit the texts are compared word by word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tokens import mixed, powers, text_slices, word_hashes

#: Words that a mask compares; the others may differ.
MASKS = ((0, 1, 2, 4), (0, 2, 3, 5), (0, 1, 4, 6))
#: Share of a passage's words that must reappear in place.
LEAST_OVERLAP = 0.6
#: An excerpt counts whatever its share: so many words of a passage in a row, of which some may be replaced.
EXCERPT_WORDS = 20
MOST_REPLACED = 2
#: Benchmark words compared in one pass over the texts; larger benchmarks take more passes.
BLOCK_WORDS = 500_000
_FILTER_BITS = 22


def _seeds(words: np.ndarray, owners: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of one mask and where they start; masks don't reach into another text."""
    n = max(0, len(words) - mask[-1])
    factors = powers(len(mask) + 2, np.uint64(0x9E3779B97F4A7C15))
    total = np.full(n, mask[1] * 64 + mask[-1], dtype=np.uint64)
    for j, offset in enumerate(mask):
        total += words[offset:n + offset] * factors[j + 1]
    starts = np.flatnonzero(owners[:n] == owners[mask[-1]:mask[-1] + n])
    return mixed(total[starts]), starts


class Passages(NamedTuple):
    """One block of benchmark texts: their words, and their seeds sorted by hash."""

    ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    starts: np.ndarray
    present: np.ndarray


def _passages(ids: pa.Array, texts: pa.Array) -> Passages:
    words, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for part in text_slices(texts):
        found = word_hashes(part)
        words.append(found.hashes)
        owners.append(found.docs + part.first)
    words, owners = np.concatenate(words), np.concatenate(owners)
    pairs = [_seeds(words, owners, mask) for mask in MASKS]
    seeds, starts = (np.concatenate(x) for x in zip(*pairs))
    order = np.argsort(seeds, kind="stable")
    present = np.zeros(1 << _FILTER_BITS, dtype=bool)
    present[seeds >> np.uint64(64 - _FILTER_BITS)] = True
    return Passages(ids, words, np.searchsorted(owners, np.arange(len(ids) + 1)), seeds[order], starts[order], present)


def _has_excerpt(same: np.ndarray) -> bool:
    """Whether enough words in a row are marked as found."""
    found = np.cumsum(np.append(0, same))
    return (found[EXCERPT_WORDS:] - found[:-EXCERPT_WORDS]).max(initial=0) >= EXCERPT_WORDS - MOST_REPLACED


def _overlaps(words: np.ndarray, owners: np.ndarray, passages: Passages) -> dict[int, list[tuple[int, float]]]:
    """Document to (passage, share of its words found), where the share or an excerpt is large enough."""
    lines = set()
    for mask in MASKS:
        seeds, starts = _seeds(words, owners, mask)
        likely = passages.present[seeds >> np.uint64(64 - _FILTER_BITS)]
        seeds, starts = seeds[likely], starts[likely]
        first = np.searchsorted(passages.seeds, seeds, "left")
        last = np.searchsorted(passages.seeds, seeds, "right")
        for start, a, b in zip(starts[last > first], first[last > first], last[last > first]):
            for place in passages.starts[a:b]:
                item = int(np.searchsorted(passages.bounds, place, "right")) - 1
                lines.add((int(owners[start]), item, int(start - place)))
    covered: dict[tuple[int, int], dict[int, np.ndarray]] = {}
    for doc, item, shift in lines:
        a, b = int(passages.bounds[item]), int(passages.bounds[item + 1])
        places = np.arange(a, b) + shift
        inside = (places >= 0) & (places < len(words))
        places = np.where(inside, places, 0)
        same = inside & (owners[places] == doc) & (words[places] == passages.words[a:b])
        covered.setdefault((doc, item), {})[shift] = same
    found: dict[int, list[tuple[int, float]]] = {}
    for (doc, item), by_shift in sorted(covered.items()):
        # Words added or left out shift the rest of a passage, by less than its length.
        main = max(sorted(by_shift), key=lambda s: by_shift[s].sum())
        length = len(by_shift[main])
        near = [same for shift, same in by_shift.items() if abs(shift - main) < length]
        together = np.logical_or.reduce(near)
        share = float(together.mean())
        if share >= LEAST_OVERLAP or any(map(_has_excerpt, [together, *by_shift.values()])):
            found.setdefault(doc, []).append((item, share))
    return found


def _blocks(benchmark: DataFrame, id_column: str, text_column: str):
    """The benchmark in parts of about BLOCK_WORDS words, one at a time on the driver."""
    texts = benchmark.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna(subset=["text"])
    words = texts.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0] or 0
    blocks = int(words // BLOCK_WORDS + 1)
    for block in range(blocks):
        part = texts.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        yield part["id"].combine_chunks(), part["text"].combine_chunks()


def _leaks_of(passages: Passages, kind: str, text: Column) -> Column:
    @F.arrow_udf(f"array<struct<item_id: {kind}, overlap: double>>")
    def compare(texts: pa.Array) -> pa.Array:
        sizes = np.zeros(len(texts) + 1, dtype=np.int32)
        items, shares = [], []
        for part in text_slices(texts):
            words = word_hashes(part)
            for doc, found in sorted(_overlaps(words.hashes, words.docs, passages).items()):
                sizes[part.first + doc + 1] = len(found)
                items += [item for item, _ in found]
                shares += [share for _, share in found]
        rows = pa.StructArray.from_arrays(
            [passages.ids.take(pa.array(items, pa.int64())), pa.array(shares, pa.float64())],
            names=["item_id", "overlap"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), rows)

    return compare(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", result_column: str = "leaks",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """`docs` with an array of the benchmark items each text contains, and how much of them.

    An item counts as contained if LEAST_OVERLAP of its words stand in the text in the same
    places relative to each other, so replaced, added and missing words are tolerated, or if
    the text has an excerpt of EXCERPT_WORDS words, however long the item is.  Words
    are compared with A-Z lower-cased.  Texts that are null or shorter than a mask contain
    nothing, and items shorter than a mask are never found.  Repeated items are all listed.
    A column named `result_column` is replaced.
    """
    kind = benchmark.schema[item_id].dataType.simpleString()
    parts = []
    found = docs
    for number, (ids, texts) in enumerate(_blocks(benchmark, item_id, item_text)):
        parts.append(f"__{result_column}_{number}")
        found = found.withColumn(parts[-1], _leaks_of(_passages(ids, texts), kind, F.col(text_column)))
    return found.withColumn(result_column, F.flatten(F.array(*parts))).drop(*parts)
