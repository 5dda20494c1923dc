"""Stretches of text that repeat with a fixed period, found by seed and extend on diagonals.

A run is a stretch of words, at least LEAST_WORDS long, that repeats its first `period` words
LEAST_REPEATS times or more and that no neighbouring word continues; `period` is the smallest
one that fits.  Words a period apart are equal, so on the diagonal of lag `period` a run leaves
an unbroken row of matches.  Periods are taken in classes (1, 2, 3 to 4, 5 to 8 and so on), and
each class has a smallest number of matches that its runs guarantee: k-grams of that width are
the seeds.  They are at least as wide as any period of the class, so within a run each one comes
back first after exactly one period, and only neighbouring occurrences need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Text worked on at once; a longer document is taken alone, whole.
SLICE_BYTES = 1 << 21

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _recurring(names: np.ndarray) -> np.ndarray:
    """The names counted from 0, and -1 for those that occur once or are -1 already."""
    out = np.full(len(names), -1, dtype=np.int64)
    at = np.flatnonzero(names >= 0)
    _, found, counts = np.unique(names[at], return_inverse=True, return_counts=True)
    again = counts > 1
    out[at] = np.where(again[found], (np.cumsum(again) - 1)[found], -1)
    return out


def _widened(grams: np.ndarray, step: int) -> np.ndarray:
    """Names of the grams that are `step` words wider, made of two overlapping ones."""
    later = np.full(len(grams), -1, dtype=np.int64)
    later[:len(grams) - step] = grams[step:]
    whole = (grams >= 0) & (later >= 0)
    return _recurring(np.where(whole, grams * (grams.max(initial=0) + 1) + later, -1))


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in a row of numbered words, by start, then period.

    Documents may follow each other if none shares a number with another.
    """
    grams, width, shorter, longest = _recurring(words), 1, 0, 1
    found = []
    while (grams >= 0).any():
        # The shortest run of the class has this many matches on its diagonal.
        overlap = max(LEAST_WORDS, LEAST_REPEATS * (shorter + 1)) - (shorter + 1)
        while width < overlap and (grams >= 0).any():
            step = min(width, overlap - width)
            grams, width = _widened(grams, step), width + step
        at = np.flatnonzero(grams >= 0)
        at = at[np.argsort(grams[at], kind="stable")]
        lags = np.diff(at)
        seeds = (grams[at[1:]] == grams[at[:-1]]) & (lags > shorter) & (lags <= longest)
        starts, lags = at[:-1][seeds], lags[seeds]
        order = np.lexsort((starts, lags))
        starts, lags = starts[order], lags[order]
        # Furthest word covered on each lag so far: a seed that starts within it extends nothing new.
        covered = starts + width
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (lags[1:] != lags[:-1]) | (starts[1:] > covered[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts))[:len(first)] - 1
        found.append((starts[first], covered[last] - starts[first] + lags[first], lags[first]))
        shorter, longest = longest, 2 * longest
    starts, lengths, periods = (np.concatenate([np.empty(0, np.int64), *part]) for part in (zip(*found) if found else [()] * 3))
    kept = lengths >= np.maximum(LEAST_WORDS, LEAST_REPEATS * periods)
    starts, lengths, periods = starts[kept], lengths[kept], periods[kept]
    order = np.lexsort((periods, starts))
    return starts[order], lengths[order], periods[order]


def _slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """Words of consecutive documents, about SLICE_BYTES of text at a time."""
    part, size = [], 0
    for text in texts.cast(pa.large_binary()):
        # Splits at space, tab, line feed, vertical tab, form feed and carriage return.
        part.append((text.as_py() or b"").split())
        size += 64 + len(text.as_py() or b"")
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _runs_of(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Runs (start, length, period) of all documents, how many each has, and the texts without repeats."""
    bounds = np.cumsum([0, *map(len, documents)])
    numbers = pa.array([w for words in documents for w in words], pa.large_binary()).dictionary_encode().indices
    numbers = numbers.to_numpy(zero_copy_only=False).astype(np.int64)
    owners = np.repeat(np.arange(len(documents)), np.diff(bounds))
    starts, lengths, periods = find_runs(owners * (numbers.max(initial=0) + 1) + numbers)
    steps = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(steps, starts + periods, 1)
    np.add.at(steps, starts + lengths, -1)
    kept = np.cumsum(steps)[:-1] == 0
    of = np.searchsorted(bounds, starts, "right") - 1
    counts = np.bincount(of, minlength=len(documents))
    texts = [b" ".join(words if not n else [w for w, k in zip(words, kept[a:]) if k])
             for words, n, a in zip(documents, counts, bounds)]
    return np.stack([starts - bounds[of], lengths, periods]), counts, texts


def _repeats(texts: pa.Array) -> pa.Array:
    runs, counts, collapsed = [np.empty((3, 0), np.int64)], [np.zeros(1, np.int64)], []
    for part in _slices(texts):
        found, n, kept = _runs_of(part)
        runs.append(found)
        counts.append(n)
        collapsed += kept
    columns = [pa.array(c) for c in np.concatenate(runs, axis=1)]
    offsets = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
    listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names=["start", "length", "period"]))
    return pa.StructArray.from_arrays([listed, pa.array(collapsed, pa.binary()).view(pa.string())],
                                      names=["runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, text_column: str = "text", result_column: str = "repeats") -> DataFrame:
    """`docs` with a struct of `runs` and `collapsed` as one more column, replacing one of that name.

    `runs` lists start (word number from 0), length and period of every run of the whole text,
    by start, then period.  `collapsed` is the text's words joined by one space, without those
    that some run repeats: of each run its first period stays, unless another run repeats that.
    Words are separated by ASCII white space and compared exactly.  A null, empty or blank text
    has no runs and an empty `collapsed`; an empty table stays empty.
    """
    repeats = F.arrow_udf(_repeats, f"runs array<{RUN}>, collapsed string")
    return docs.withColumn(result_column, repeats(F.col(text_column)))


def strongest_run(runs: Column) -> Column:
    """The run that repeats most often for its period; null if there is none.

    Of equal ones, the first of the list.
    """
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(runs, F.lit(None).cast(RUN), lambda best, run: F.when(better(best, run), run).otherwise(best))
