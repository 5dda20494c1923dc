"""Periodic stretches against a search of every period and start."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripflow.llm.periodic_runs import find_periodic_runs, find_runs


def _runs(words: list) -> list[tuple]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            if length >= max(6, 4 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_match_exhaustive_search(letters):
    draw = random.Random(letters)
    for _ in range(600):
        words = [draw.randrange(letters) for _ in range(draw.randrange(80))]
        for _ in range(draw.randrange(3)):
            at, period = draw.randrange(len(words) + 1), draw.randint(1, 12)
            words[at:at] = words[at:at + period] * draw.randint(1, 8)
        found = [tuple(map(int, run)) for run in zip(*find_runs(np.array(words, dtype=np.int64)))]
        assert found == _runs(words)


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "ha ha ha ha ha ha", "a b\fa b a  b a b c", "x y " * 6, "a b c", "w " * 300_000]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(4, texts[4], "kept")]
    docs = spark.createDataFrame(rows, "id int, text string, `repeats.runs` string")
    found = find_periodic_runs(docs)
    assert found.columns == ["id", "text", "repeats.runs", "repeats"]
    found = [(r["id"], [tuple(run) for run in r["repeats"]["runs"]], r["repeats"]["collapsed"]) for r in found.collect()]
    assert sorted(found) == sorted([
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [(0, 6, 1)], "ha"), (4, [(0, 8, 2)], "a b c"), (4, [(0, 8, 2)], "a b c"),
        (5, [(0, 6, 1)], "x y"), (6, [], "a b c"), (7, [(0, 300_000, 1)], "w")])
    assert find_periodic_runs(docs.limit(0)).collect() == []
