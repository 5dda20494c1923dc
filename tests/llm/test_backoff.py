"""The backoff automaton against the recursive definition of its model."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tripflow.llm.backoff_model import LONGEST_NGRAM, PRIOR, score_texts


def _expected(texts: list, training: list) -> list[float]:
    split = [["<", *(t or "").lower().split(), ">"] for t in texts]
    grams = Counter(tuple(words[i - n:i]) for words, learn in zip(split, training) if learn
                    for n in range(1, LONGEST_NGRAM + 1) for i in range(n, len(words) + 1))
    plain = {g: c for g, c in grams.items() if len(g) == 1 and g != ("<",)}
    level = sum(plain.values()) + 0.5 * (len(plain) + 1)

    def chance(before: tuple, word: str) -> float:
        if not before:
            return (grams[word,] + 0.5) / level
        return (grams[*before, word] + PRIOR * chance(before[1:], word)) / (grams[before] + PRIOR)

    return [sum(math.log10(chance(tuple(words[max(0, i - LONGEST_NGRAM + 1):i]), words[i])) for i in range(1, len(words)))
            for words in split]


def test_scores_match_the_recursive_model(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice("the cat sat on A mat".split()) for _ in range(draw.randrange(12))) for _ in range(150)]
    texts += [None, "", " \n", "unknown words only", "the cat " * 700, texts[0], texts[0]]
    training = [draw.random() < 0.7 for _ in texts[:-4]] + [False, True, True, None]
    rows = list(zip(range(len(texts)), texts, training, ["kept"] * len(texts)))
    docs = spark.createDataFrame(rows, "id int, text string, learn boolean, score string").repartition(5)
    found = score_texts(docs, "learn")
    assert found.columns == ["id", "learn", "n_tokens", "n_known", "base_score", "score", "train_tokens"]
    scores = {r["id"]: r["score"] for r in found.collect()}
    assert [scores[i] for i in range(len(texts))] == pytest.approx(_expected(texts, training), rel=1e-9)
    assert score_texts(docs.limit(0), "learn").collect() == []
    assert {r["score"] for r in score_texts(docs.filter("not learn"), "learn").collect()} == {0.0}
