"""Language proportions of documents by expectation-maximisation over n-gram likelihoods.

Each language is a distribution over hashed byte trigrams, learned from labelled texts.  A
document is a mixture of languages and of a flat noise component; its proportions maximise
the likelihood of its trigrams, and languages that don't raise the likelihood by more than
a penalty are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.tokens import Texts, text_slices

#: Cells that trigrams are hashed to; a model holds one number per cell and language.
CELLS = 4096
SMOOTHING = 0.5
#: Log-likelihood that each further language must add, times the log of the trigram count.
PENALTY = 3.0
RANKING_STEPS = 8
FITTING_STEPS = 12
UNKNOWN = "und"
NOISE = "noise"

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 32
_LETTERS[97:123] = np.arange(97, 123)


def _trigram_counts(texts: Texts) -> np.ndarray:
    """Documents by cells: how often each cell's trigrams occur, digits and signs as blanks."""
    n = len(texts.bounds) - 1
    codes = _LETTERS[texts.data]
    if len(codes) < 3:
        return np.zeros((n, CELLS), dtype=np.float32)
    grams = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    cells = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(20)).astype(np.int64)
    owner = np.repeat(np.arange(n), np.diff(texts.bounds))
    whole = (owner[:-2] == owner[2:]) & ((codes[:-2] != 32) | (codes[1:-1] != 32) | (codes[2:] != 32))
    found = np.bincount(owner[:-2][whole] * CELLS + cells[whole], minlength=n * CELLS)
    return found.reshape(n, CELLS).astype(np.float32)


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), dtype=object)
        for texts in text_slices(batch.column(0)):
            counts = _trigram_counts(texts)
            own = languages[texts.first:texts.first + len(counts)]
            for language in set(own):
                totals[language] = totals.get(language, 0) + counts[own == language].sum(0, dtype=np.float64)
    for language, counts in totals.items():
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(cells)), pa.array(cells), pa.array(counts[cells])],
            names=["language", "cell", "n"])


class LanguageModel:
    """Trigram likelihoods of the learned languages; the last row is flat noise."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + SMOOTHING
        known = smooth / smooth.sum(1, keepdims=True)
        self.table = np.vstack([known, np.full((1, CELLS), 1 / CELLS)]).astype(np.float32)

    def _fit(self, counts: np.ndarray, allowed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Shares of the allowed components after `steps` rounds, and their log-likelihood."""
        shares = allowed / allowed.sum(1, keepdims=True)
        total = np.maximum(counts.sum(1, keepdims=True), 1)
        for _ in range(steps):
            shares = shares * ((counts / (shares @ self.table)) @ self.table.T) / total
            shares = np.maximum(shares, 1e-9) * allowed
            shares /= shares.sum(1, keepdims=True)
        return shares, np.einsum("ij,ij->i", counts, np.log(shares @ self.table))

    def mixtures(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares within the chosen set of components, and a first estimate over all of them."""
        n, k = len(counts), len(self.table)
        penalty = PENALTY * np.log(np.maximum(counts.sum(1), 2))
        alone = counts @ np.log(self.table).T
        best = alone.max(1)
        chosen = np.zeros((n, k), dtype=np.float32)
        chosen[np.arange(n), alone.argmax(1)] = 1
        ranking, _ = self._fit(counts, np.ones((n, k), dtype=np.float32), RANKING_STEPS)
        rank = np.argsort(np.argsort(-ranking, axis=1, kind="stable"), axis=1)
        rows = np.arange(n)
        for size in range(2, k + 1):
            shares, fit = self._fit(counts[rows], (rank[rows] < size).astype(np.float32), FITTING_STEPS)
            fit -= (size - 1) * penalty[rows]
            better = fit > best[rows]
            rows, shares, fit = rows[better], shares[better], fit[better]
            if not len(rows):
                break
            chosen[rows], best[rows] = shares, fit
        return chosen, ranking


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learns from every row that has a text and a language.

    Trigrams are counted in the tasks and summed over all rows; the driver receives at most
    CELLS numbers per language, however many documents there are.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("language"))
    counted = (
        rows.dropna().mapInArrow(_language_counts, "language string, cell long, n double")
        .groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counted["language"].unique())
    counts = np.zeros((len(languages), CELLS))
    places = {language: i for i, language in enumerate(languages)}
    counts[counted["language"].map(places).to_numpy(dtype=int), counted["cell"].to_numpy(dtype=int)] = counted["n"]
    return LanguageModel(languages, counts)


def mixture_of(model: LanguageModel, text: Column) -> Column:
    """Struct of `language`, `score` (its share) and `mixture` (every chosen component's share).

    `language` is `und`, with score 0, where the text is null, has no letter, or nothing was
    learned.  Whole texts count, however long.  The share explained by no language appears in
    `mixture` as `noise`.  Equal shares go to the alphabetically first language.
    """
    parts = pa.list_(pa.struct([("language", pa.string()), ("share", pa.float64())]))
    names = np.array([*model.languages, NOISE], dtype=object)

    @F.arrow_udf("language string, score double, mixture array<struct<language: string, share: double>>")
    def identify(texts: pa.Array) -> pa.Array:
        languages, scores, mixtures = [], [], []
        for part in text_slices(texts):
            chosen, ranking = model.mixtures(_trigram_counts(part))
            for shares, rough in zip(chosen, ranking):
                known = shares[:-1] if shares[:-1].any() else rough[:-1]
                top = int(known.argmax())
                languages.append(names[top])
                scores.append(min(1.0, float(known[top])))
                mixtures.append([{"language": names[i], "share": float(shares[i])}
                                 for i in np.argsort(-shares, kind="stable") if shares[i] > 0])
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(mixtures, parts)],
            names=["language", "score", "mixture"])

    # Else a filter on the result would have every text identified twice, by two workers at once.
    identify = identify.asNondeterministic()
    nothing = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"),
                       F.array().cast("array<struct<language: string, share: double>>").alias("mixture"))
    if not model.languages:
        return nothing
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), identify(text)).otherwise(nothing)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                       result_column: str = "identified") -> DataFrame:
    """`docs` with the struct of `mixture_of` as one more column, replacing one of that name."""
    return docs.withColumn(result_column, mixture_of(model, F.col(text_column)))
