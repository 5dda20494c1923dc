"""Exact search for the largest inner products, as a Voronoi join of queries and data.

Every vector belongs to the cell of its nearest pivot.  For each query cell, cut into rings by
distance from the pivot, two numbers summarise its members: how many there are and how far from
the pivot the farthest lies.  With the members nearest to every pivot as witnesses, each ring
gets a score that the k-th best partner of all its queries reaches at least.  A data vector is
sent only to the rings where the pivot's score and the ring's width let it reach that bound.
Rings are gathered into groups of queries, and every group is solved where its data meets it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.vectors import EXACT, is_complete, largest_component, scaled, whole_numbers

#: Rows, chosen by hashed id, whose vectors are the centres of the cells.
PIVOTS = 128
RINGS = 8
#: Queries solved together in one task; a larger ring is dealt to several groups.
GROUP_QUERIES = 4096
#: Data vectors sent as one row, and about how many of them one task of a group works through.
PACK = 1024
TASK_VECTORS = 1 << 18
LEAST_TASKS = 16
#: Room for rounding in comparisons of bounds.
SLACK = 1e-6

PACKED = "group int, share int, is_data boolean, ids binary, vectors binary"


class Cells(NamedTuple):
    """Pivots, and the width of a ring."""

    pivots: np.ndarray
    ring: float

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cell, distance from its pivot and ring of every vector."""
        squares = (vectors**2).sum(1)[:, None] - 2 * vectors @ self.pivots.T + (self.pivots**2).sum(1)
        cell = squares.argmin(1)
        away = np.sqrt(((vectors - self.pivots[cell]) ** 2).sum(1))
        return cell, away, np.minimum(away // self.ring, RINGS - 1).astype(np.int64)


class Groups(NamedTuple):
    """By ring (cell * RINGS + ring): radius, score that is reached at least, first group and number of groups."""

    radius: np.ndarray
    bound: np.ndarray
    first: np.ndarray
    number: np.ndarray


def _summaries(cells: Cells, k: int, scale: float, width: int):
    """Per task: number and radius of the queries of each ring, and the k vectors nearest to each pivot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, radius = np.zeros(len(cells.pivots) * RINGS, np.int64), np.zeros(len(cells.pivots) * RINGS)
        near = (np.empty(0, np.int64), np.empty(0), np.empty((0, width)))
        for batch in batches:
            vectors = scaled(batch.column(2), scale, width)
            asks = batch.column(1).to_numpy(zero_copy_only=False)
            cell, away, ring = cells.of(vectors)
            np.add.at(counts, (cell * RINGS + ring)[asks], 1)
            np.maximum.at(radius, (cell * RINGS + ring)[asks], away[asks])
            near = [np.concatenate(x) for x in zip(near, (cell, away, vectors))]
            order = np.lexsort((near[1], near[0]))
            rank = np.arange(len(order)) - np.searchsorted(near[0][order], near[0][order])
            near = [x[order[rank < k]] for x in near]
        rings = np.flatnonzero(counts)
        vectors = [None] * len(rings) + [v.tobytes() for v in near[2]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([rings, near[0]])), pa.array(np.concatenate([radius[rings], near[1]])),
             pa.array(np.concatenate([counts[rings], np.zeros(len(near[0]), np.int64)])), pa.array(vectors, pa.binary())],
            names=["place", "distance", "queries", "vector"])
    return run


def _grouped(cells: Cells, rings: list, witnesses: np.ndarray, k: int) -> Groups:
    """Bounds of every ring with queries, and how they share groups; narrow rings come first."""
    n = len(cells.pivots) * RINGS
    groups = Groups(np.zeros(n), np.full(n, np.inf), np.zeros(n, np.int64), np.ones(n, np.int64))
    norms = np.sqrt((witnesses**2).sum(1))
    group, held = 0, 0
    for place, radius, queries in sorted(rings, key=lambda r: (r[0] % RINGS, r[0])):
        groups.radius[place] = radius
        # One more than k, as a query is not its own partner.
        reached = np.sort(witnesses @ cells.pivots[place // RINGS] - radius * norms)[::-1]
        groups.bound[place] = reached[k] if len(reached) > k else -np.inf
        if held and held + queries > GROUP_QUERIES:
            group, held = group + 1, 0
        groups.first[place], groups.number[place] = group, -(-queries // GROUP_QUERIES)
        group, held = group + groups.number[place] - 1, held + queries if queries <= GROUP_QUERIES else GROUP_QUERIES
    return groups


def _dealt(cells: Cells, groups: Groups, shares: int, scale: float, width: int, kind: str):
    """Sends queries to all tasks of their group, and packs of data to one task of each group that may need them."""
    used = np.flatnonzero(np.isfinite(groups.radius) & (groups.bound < np.inf))
    members = [(g, used[(groups.first[used] <= g) & (g < groups.first[used] + groups.number[used])])
               for g in range(int((groups.first + groups.number)[used].max(initial=0)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again deals its rows in the same way.
        task = TaskContext.get().partitionId()
        turn, row = task, task << 33
        for batch in batches:
            for start in range(0, batch.num_rows, PACK):
                pack = batch.slice(start, PACK)
                ids, vectors = pack.column(0).to_numpy(), scaled(pack.column(2), scale, width)
                asks = np.flatnonzero(pack.column(1).to_numpy(zero_copy_only=False))
                rows = row + np.arange(len(ids))
                turn, row = turn + 1, row + len(ids)
                out = []
                cell, _, ring = cells.of(vectors[asks])
                place = cell * RINGS + ring
                group = groups.first[place] + rows[asks] % groups.number[place]
                for g in np.unique(group):
                    own = asks[group == g]
                    packed = np.stack([rows[own], ids[own]]).tobytes(), vectors[own].astype(kind).tobytes()
                    out += [(g, share, False, *packed) for share in range(shares)]
                scores, norms = vectors @ cells.pivots.T, np.sqrt((vectors**2).sum(1))
                for g, places in members:
                    highest = scores[:, places // RINGS] + norms[:, None] * groups.radius[places]
                    needed = (highest >= groups.bound[places] - SLACK * (1 + np.abs(highest))).any(1)
                    if needed.any():
                        out.append((g, turn % shares, True, ids[needed].tobytes(), vectors[needed].astype(kind).tobytes()))
                if out:
                    types = (pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                     names=["group", "share", "is_data", "ids", "vectors"])
    return run


class _Best:
    """The k best partners so far of a group's queries."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.rows, self.ids, self.vectors, self.k = rows, ids, vectors, k
        self.query, self.score, self.partner = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors @ vectors.T
        least = self.least
        if len(ids) > self.k + 1 and np.isinf(least).any():
            # At most one of the k + 1 best is the query itself.
            least = np.maximum(least, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        query, place = np.nonzero(scores >= least[:, None])
        other = self.ids[query] != ids[place]
        query, place = query[other], place[other]
        if not len(query):
            return
        query = np.concatenate([self.query, query])
        score = np.concatenate([self.score, scores[query[len(self.query):], place].astype(np.int64)])
        partner = np.concatenate([self.partner, ids[place]])
        order = np.lexsort((partner, -score, query))
        query, score, partner = query[order], score[order], partner[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.query, self.score, self.partner = query[best], score[best], partner[best]
        full = rank == self.k - 1
        self.least[query[full]] = score[full]

    def result(self) -> pa.RecordBatch:
        offsets = pa.array(np.searchsorted(self.query, np.arange(len(self.ids) + 1)), pa.int32())
        # Stored as minus the score, so that ascending order puts the best first.
        found = pa.StructArray.from_arrays([pa.array(-self.score), pa.array(self.partner)], names=["minus", "id"])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.rows), pa.array(self.ids), pa.ListArray.from_arrays(offsets, found)],
            names=["query_row", "query_id", "found"])


def _solved(k: int, width: int, kind: str, number: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, queries, best = None, [], None
        for batch in batches:
            for group, share, is_data, ids, vectors in zip(*batch.columns):
                if task != (group.as_py(), share.as_py()):
                    if best:
                        yield best.result()
                    task, queries, best = (group.as_py(), share.as_py()), [], None
                ids = np.frombuffer(ids.as_py(), np.int64)
                vectors = np.frombuffer(vectors.as_py(), kind).reshape(-1, width).astype(number)
                if not is_data.as_py():
                    queries.append((ids.reshape(2, -1), vectors))
                    continue
                if best is None:
                    (rows, asking), asked = np.concatenate([i for i, _ in queries], axis=1), np.concatenate([v for _, v in queries])
                    best = _Best(rows, asking, asked, k)
                best.add(ids, vectors)
        if best:
            yield best.result()
    return run


def best_partners(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, id_column: str = "vec_id",
                  vector_column: str = "embedding") -> DataFrame:
    """The k rows with the highest inner product for every query row, all if there are fewer.

    Returns `query_id`, `rank` (from 1), `id_column` and `score`.  Components x count as
    floor(scale * x), scores are exact whole numbers, and ties go to the smaller id.  All rows
    are candidates but those with the query's own id.

    Rows without an id take no part, nor do rows whose vector is null or has null or non-finite
    components.  Shorter vectors are filled up with zeros.  A repeated row is a candidate each
    time, and a repeated query is answered each time.  Without queries or partners the result is
    empty.  Components too large for exact scores raise a ValueError.
    """
    spark = vectors.sparkSession
    kept = vectors.filter(F.col(id_column).isNotNull() & is_complete(F.col(vector_column))).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.col(vector_column).alias("vector"))
    rows, asking, width, peak = kept.agg(
        F.count("*"), F.count_if("asks"), F.max(F.size("vector")), F.max(largest_component(F.col("vector")))).first()
    width, peak = max(1, width or 0), (peak or 0) * scale + 1
    if width * peak**2 >= EXACT:
        raise ValueError(f"components of {vector_column} reach {peak / scale}, too large for exact scores")
    result = f"query_id bigint, rank int, `{id_column}` bigint, score bigint"
    if not asking:
        return spark.createDataFrame([], result)
    pivots = whole_numbers(kept.orderBy(F.xxhash64("id"), "id", "vector").limit(PIVOTS), "vector", scale, width)
    cells = Cells(pivots, max(1.0, 2 * math.sqrt((pivots**2).sum(1).max()) / RINGS))

    # The driver gets one row per ring and k + 1 witnesses per pivot, however many vectors there are.
    summary = kept.mapInArrow(_summaries(cells, k + 1, scale, width),
                              "place long, distance double, queries long, vector binary")
    nearest = Window.partitionBy("place").orderBy("distance", "vector")
    found = summary.filter("vector is null").groupBy("place", F.lit(None).cast("binary").alias("vector")).agg(
        F.max("distance").alias("distance"), F.sum("queries").alias("queries"))
    found = found.unionByName(summary.filter("vector is not null").withColumn("nth", F.row_number().over(nearest))
                              .filter(F.col("nth") <= k + 1).drop("nth")).collect()
    witnesses = np.array([np.frombuffer(r["vector"]) for r in found if r["vector"] is not None]).reshape(-1, width)
    groups = _grouped(cells, [(r["place"], r["distance"], r["queries"]) for r in found if r["vector"] is None], witnesses, k)

    shares = max(LEAST_TASKS, -(-rows // TASK_VECTORS))
    kind = "<i2" if peak < 2**15 else "<i8"
    number = "float32" if width * peak**2 < 2**24 else "float64"
    tasks = shares * int((groups.first + groups.number).max())
    dealt = kept.mapInArrow(_dealt(cells, groups, shares, scale, width, kind), PACKED)
    partial = (
        dealt.repartition(tasks, "group", "share").sortWithinPartitions("group", "share", "is_data")
        .mapInArrow(_solved(k, width, kind, number),
                    "query_row long, query_id long, found array<struct<minus: bigint, id: bigint>>"))
    best = partial.groupBy("query_row", "query_id").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return best.select("query_id", F.posexplode("found").alias("place", "partner")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("partner.id").alias(id_column), (-F.col("partner.minus")).alias("score"))
