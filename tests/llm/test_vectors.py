"""Vector codes and product search against plain recomputations, on tables and on small odd rows."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import jobs, product_search
from tripflow.llm.product_search import best_partners
from tripflow.llm.vector_codes import BallTrees, compress_vectors


def _complete(rows: list[dict]) -> list[dict]:
    return [r for r in rows if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]


def _best(rows: list[dict], is_query, k: int) -> list[tuple]:
    ids = np.array([r["vec_id"] for r in rows])
    values = np.floor(64 * np.array([r["embedding"] for r in rows], dtype=np.float64)).astype(np.int64)
    out = []
    for i, vec_id in enumerate(ids):
        if is_query(vec_id):
            scores = values @ values[i]
            others = [j for j in np.lexsort((ids, -scores)) if ids[j] != vec_id][:k]
            out += [(vec_id, n + 1, ids[j], scores[j]) for n, j in enumerate(others)]
    return sorted(out)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


def test_best_partners_match_all_scores(spark, folder):
    rows = _complete([r.asDict() for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()])
    found = jobs.nearest_vectors(spark, folder)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == _best(rows, lambda i: i % 20 == 0, 20)


def test_tight_groups_of_queries_get_only_what_they_need(spark, monkeypatch):
    """Three clusters and scattered rest; with small groups, rings are split and bounds leave data out."""
    monkeypatch.setattr(product_search, "GROUP_QUERIES", 16)
    monkeypatch.setattr(product_search, "PACK", 32)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(3, 8)) * 3
    points = np.concatenate([c + rng.normal(size=(120, 8)) * 0.02 for c in centres] + [rng.normal(size=(80, 8))])
    rows = [{"vec_id": i, "embedding": [float(x) for x in p]} for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = best_partners(table, F.col("vec_id") % 3 == 0, k=5)
    assert sorted(map(tuple, found.collect())) == _best(rows, lambda i: i % 3 == 0, 5)


def test_partners_of_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0]), (3, [1.0, None]), (4, None),
            (5, [math.nan, 1.0]), (6, [math.inf, 0.0]), (None, [1.0, 1.0]), (7, []), (7, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    found = best_partners(table, F.col("vec_id") == 0, k=4)
    assert sorted(map(tuple, found.collect())) == sorted(2 * [(0, 1, 1, 4096), (0, 2, 2, 4096), (0, 3, 7, 0), (0, 4, 7, 0)])
    assert best_partners(table.limit(0), F.col("vec_id") == 0).collect() == []
    assert best_partners(table, F.col("vec_id") == 99).collect() == []
    assert best_partners(table.limit(1), F.col("vec_id") == 0).collect() == []
    with pytest.raises(ValueError, match="too large"):
        best_partners(spark.createDataFrame([(0, [1e9])], "vec_id long, embedding array<double>"), F.col("vec_id") == 0)


def _coded(rows: list[dict]) -> tuple[dict, str]:
    rows = sorted(rows, key=lambda r: r["vec_id"])
    parts = np.floor(256 * np.array([r["embedding"] for r in rows], dtype=np.float64)).astype(np.int64).reshape(len(rows), 16, -1)
    books = parts[:64].copy()
    gaps = lambda: ((parts[:, None] - books[None]) ** 2).sum(3)
    for _ in range(2):
        near = gaps().argmin(1)
        for p in range(16):
            for e in set(near[:, p]):
                own = parts[near[:, p] == e, p]
                books[e, p] = own.sum(0) // len(own)
    near, error = gaps().argmin(1), gaps().min(1).sum(1)
    by_label = defaultdict(int)
    for row, e in zip(rows, error):
        by_label[row["label"]] += e
    written = ",".join(map(str, books.transpose(1, 0, 2).reshape(-1)))
    return ({r["vec_id"]: ("".join(f"{c:02x}" for c in n), e, by_label[r["label"]]) for r, n, e in zip(rows, near, error)},
            hashlib.sha256(written.encode()).hexdigest())


def test_codes_match_plain_k_means(spark, folder):
    rows = _complete([r.asDict() for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()])
    expected, digest = _coded(rows)
    found = jobs.vector_codes(spark, folder).collect()
    assert {r["codebooks_sha256"] for r in found} == {digest}
    assert len(found) == len(rows)
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in found} == expected


@pytest.mark.parametrize("n", [1, 2, 5, 64, 700])
def test_balls_decide_like_single_points(n):
    """Few distinct points, so that many ties and equal parts occur."""
    rng = np.random.default_rng(n)
    parts = rng.integers(-4, 4, (3, n, 2)).astype(float)
    books = rng.integers(-4, 4, (3, 7, 2)).astype(float)
    gaps = ((parts[:, :, None] - books[:, None]) ** 2).sum(3)
    trees = BallTrees.from_bytes(BallTrees.build(parts).to_bytes())
    codes, error = trees.nearest(books)
    assert (codes.T == gaps.argmin(2)).all() and (error == gaps.min(2).sum(0)).all()
    sums, counts = trees.assigned_sums(books)
    for p in range(3):
        for e in range(7):
            own = parts[p][gaps[p].argmin(1) == e]
            assert counts[p, e] == len(own) and (sums[p, e] == own.sum(0)).all()


def test_codes_of_odd_rows(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (None, [1.0]), (2, []), (3, None), (4, [None]), (5, [math.inf])]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], "vec_id long, embedding array<double>, code string, `a.b` int")
    found, books = compress_vectors(table, parts=2, entries=2)
    assert found.columns == ["vec_id", "a.b", "code", "error"] and books.shape == (2, 2, 2)
    assert sorted((r["vec_id"] or 0, r["code"].hex(), r["error"]) for r in found.collect()) == [
        (0, "0000", 128**2), (1, "0101", 0), (1, "0101", 0), (2, "0000", 128**2)]
    empty, books = compress_vectors(table.limit(0))
    assert empty.collect() == [] and books.size == 0
