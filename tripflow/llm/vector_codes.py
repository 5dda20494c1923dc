"""Product-quantisation codes for vectors, with k-means speeded up by trees of balls.

Vectors are cut into equal parts, and every part is replaced by the index of the nearest entry
of its codebook.  The codebooks are improved by k-means.  Parts are kept in balls that know the
sum and number of their members.  A tree of balls is built from the middle out: anchors far from
each other take the parts nearest to them, close anchors are merged upwards to one root, and
each anchor is divided downwards.  On the way down, a ball inherits its parent's list of candidate
entries and drops those that can't be nearest to any member; a ball left with one entry adds its
cached sum at once, and only members of undecided leaves are compared one by one.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.vectors import EXACT, is_complete, largest_component, scaled, whole_numbers
from tripflow.session import work_dir

#: Vectors whose parts share one tree per part position.
BLOCK = 4096


class Codes(NamedTuple):
    """Coded rows, and the codebooks by part, entry and position within the part."""

    rows: DataFrame
    codebooks: np.ndarray


def _spans(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each stretch of equal numbers."""
    first = np.flatnonzero(np.diff(groups, prepend=-1))
    return first, np.diff(first, append=len(groups))


def _gaps(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances between points and others of the same place."""
    away = points - others
    return np.einsum("...j,...j->...", away, away)


def _divided(points: np.ndarray, groups: np.ndarray, pieces: int) -> np.ndarray:
    """Piece (0 to `pieces` - 1) of every point within its group; `groups` ascend.

    Each further anchor is the group's point farthest from its own anchor, and takes the
    points that are nearer to it.
    """
    first, lengths = _spans(groups)
    anchor = np.repeat(first, lengths)
    gap = _gaps(points, points[anchor])
    piece = np.zeros(len(points), dtype=np.int64)
    for i in range(1, pieces):
        farthest = np.flatnonzero(gap == np.repeat(np.maximum.reduceat(gap, first), lengths))
        chosen = farthest[np.searchsorted(farthest, first)]
        offer = _gaps(points, np.repeat(points[chosen], lengths, axis=0))
        nearer = offer < gap
        piece[nearer], gap[nearer] = i, offer[nearer]
    return piece


def _summed(points: np.ndarray, groups: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the points of each group 0 to n - 1."""
    sums = np.stack([np.bincount(groups, column, n) for column in points.T], axis=1)
    return sums, np.bincount(groups, minlength=n)


class BallTrees:
    """One tree of balls per part position, over the parts of one block of vectors.

    Nodes are numbered per tree: leaves, then anchors, then merged balls, the root last.
    `points` are ordered by position and leaf; `row` is the place of each one's vector in the block.
    """

    FIELDS = ("points", "row", "parent", "sums", "counts", "radius")

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)
        members = self.counts[:, :int(self.parent[0, 0])].reshape(-1)
        self.leaf = np.repeat(np.arange(len(members)), members)

    @classmethod
    def build(cls, parts: np.ndarray) -> BallTrees:
        """Trees over `parts`, an array by position, vector and place within the part."""
        p, n, width = parts.shape
        anchors = math.isqrt(n - 1) + 1
        pieces = math.isqrt(anchors - 1) + 1
        points, position = parts.reshape(p * n, width), np.repeat(np.arange(p), n)
        ball = position * anchors + _divided(points, position, anchors)
        order = np.argsort(ball, kind="stable")
        leaf = ball[order] * pieces + _divided(points[order], ball[order], pieces)
        again = np.argsort(leaf, kind="stable")
        order, leaf = order[again], leaf[again]
        points = points[order]

        sums, counts = _summed(points, leaf, p * anchors * pieces)
        centres = sums / np.maximum(counts, 1)[:, None]
        radius = np.zeros(len(counts))
        first, _ = _spans(leaf)
        radius[leaf[first]] = np.sqrt(np.maximum.reduceat(_gaps(points, centres[leaf]), first))
        levels = [(sums.reshape(p, -1, width), counts.reshape(p, -1), radius.reshape(p, -1))]
        by_anchor = lambda x: x.reshape(p, anchors, pieces, *x.shape[1:])
        top_sums, top_counts = by_anchor(sums).sum(2), by_anchor(counts).sum(2)
        top = top_sums / np.maximum(top_counts, 1)[..., None]
        reach = np.sqrt(_gaps(by_anchor(centres), top[:, :, None])) + by_anchor(radius)
        levels.append((top_sums, top_counts, np.where(by_anchor(counts) > 0, reach, 0).max(2)))
        parent = np.full((p, anchors * pieces + 2 * anchors - 1), -1)
        parent[:, :anchors * pieces] = anchors * pieces + np.arange(anchors * pieces) // pieces
        levels += cls._merged(*levels[1], parent, anchors * pieces)
        sums, counts, radius = (np.concatenate(x, axis=1) for x in zip(*levels))
        small = np.abs(points).max() < 2**15
        return cls(points=points.astype(np.int16 if small else np.int32), row=(order % n).astype(np.uint16),
                   parent=parent.astype(np.int16), sums=sums, counts=counts.astype(np.int32), radius=radius)

    @staticmethod
    def _merged(sums: np.ndarray, counts: np.ndarray, radius: np.ndarray, parent: np.ndarray, first: int) -> list:
        """Merges, again and again, the two balls that fit into the smallest common one."""
        p, n, _ = sums.shape
        sums, counts, radius = sums.copy(), counts.copy(), radius.copy()
        centres = sums / np.maximum(counts, 1)[..., None]
        node = np.tile(np.arange(first, first + n), (p, 1))
        every, out = np.arange(p), []
        apart = np.sqrt(_gaps(centres[:, :, None], centres[:, None])) + radius[:, :, None] + radius[:, None]
        apart[:, np.arange(n), np.arange(n)] = np.inf
        for made in range(first + n, first + 2 * n - 1):
            a, b = np.divmod(apart.reshape(p, -1).argmin(1), n)
            parent[every, node[every, a]] = parent[every, node[every, b]] = made
            old = [(centres[every, i].copy(), np.where(counts[every, i] > 0, radius[every, i], -np.inf)) for i in (a, b)]
            sums[every, a] += sums[every, b]
            counts[every, a] += counts[every, b]
            centre = sums[every, a] / np.maximum(counts[every, a], 1)[:, None]
            reach = np.maximum(*[np.sqrt(_gaps(c, centre)) + r for c, r in old])
            centres[every, a], radius[every, a], node[every, a] = centre, np.maximum(reach, 0), made
            near = np.sqrt(_gaps(centres, centre[:, None])) + radius + radius[every, a][:, None]
            near[np.isinf(apart[every, a]) & (np.arange(n) != b[:, None])] = np.inf
            near[every, a] = near[every, b] = np.inf
            apart[every, a] = apart[every, :, a] = near
            apart[every, b] = apart[every, :, b] = np.inf
            out.append((sums[every, a][:, None], counts[every, a][:, None], radius[every, a][:, None]))
        return out

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self.FIELDS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTrees:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)

    def _candidates(self, codebooks: np.ndarray) -> np.ndarray:
        """By position and node, which entries may be nearest to some member."""
        p, nodes = self.parent.shape
        entries = codebooks.shape[1]
        between = np.sqrt(_gaps(codebooks[:, :, None], codebooks[:, None]))
        allowed = np.ones((p, nodes + 1, entries), dtype=bool)
        every = np.arange(p)[:, None]
        anchors = int(self.parent[0, 0])
        merged = anchors + (nodes - anchors + 1) // 2
        # Parents first: merged balls one by one from the root, then all anchors, then all leaves.
        for part in [*(slice(i, i + 1) for i in range(nodes - 1, merged - 1, -1)), slice(anchors, merged), slice(0, anchors)]:
            inherited = allowed[every, self.parent[:, part]]
            centre = self.sums[:, part] / np.maximum(self.counts[:, part], 1)[..., None]
            gap = _gaps(centre[:, :, None], codebooks[:, None])
            nearest = np.where(inherited, gap, np.inf).argmin(2)
            # Moving from the centre towards entry b gains at most twice the radius times |a - b| on entry a.
            gain = 2 * self.radius[:, part][..., None] * between[every, nearest]
            lead = np.take_along_axis(gap, nearest[..., None], 2)
            allowed[:, part] = inherited & (gap <= (lead + gain) * (1 + 1e-9) + 1e-3)
        return allowed[:, :-1]

    def _compared(self, codebooks: np.ndarray, allowed: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Nearest allowed entry of the chosen points, the first of equally near ones."""
        p, n = len(codebooks), len(self.points) // len(codebooks)
        out = np.empty(len(chosen), dtype=np.int64)
        edges = np.searchsorted(chosen, np.arange(p + 1) * n)
        leaves = int(self.parent[0, 0])
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            points, entries = self.points[chosen[a:b]].astype(np.float64), codebooks[i]
            gap = (entries**2).sum(1) - 2 * (points @ entries.T)
            gap[~allowed[i, self.leaf[chosen[a:b]] - i * leaves]] = np.inf
            out[a:b] = gap.argmin(1)
        return out

    def assigned_sums(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the parts nearest to each entry, by position and entry."""
        p, entries, width = codebooks.shape
        allowed = self._candidates(codebooks)
        single = allowed.sum(2) == 1
        above = np.concatenate([single, np.zeros((p, 1), dtype=bool)], axis=1)[np.arange(p)[:, None], self.parent]
        position, node = np.nonzero(single & ~above)
        owner = position * entries + allowed[position, node].argmax(1)
        sums, _ = _summed(self.sums[position, node], owner, p * entries)
        counts = np.bincount(owner, self.counts[position, node], p * entries)
        leaves, n = int(self.parent[0, 0]), len(self.points) // p
        open_points = np.flatnonzero(~single[:, :leaves].reshape(-1)[self.leaf])
        owner = open_points // n * entries + self._compared(codebooks, allowed, open_points)
        more_sums, more_counts = _summed(self.points[open_points], owner, p * entries)
        return (sums + more_sums).reshape(p, entries, width), (counts + more_counts).reshape(p, entries)

    def nearest(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of every part, by vector and position, and squared distances summed over a vector's parts."""
        p, n = len(codebooks), len(self.points) // len(codebooks)
        allowed = self._candidates(codebooks)
        leaves = int(self.parent[0, 0])
        by_leaf = allowed[:, :leaves].reshape(p * leaves, -1)
        found = by_leaf.argmax(1)[self.leaf]
        open_points = np.flatnonzero((by_leaf.sum(1) > 1)[self.leaf])
        found[open_points] = self._compared(codebooks, allowed, open_points)
        position = np.repeat(np.arange(p), n)
        error = _gaps(self.points, codebooks[position, found])
        codes = np.empty((n, p), dtype=np.uint8)
        codes[self.row, position] = found
        return codes, np.bincount(self.row, error, n).astype(np.int64)


def _plant(parts: int, width: int, scale: float):
    """Packs vectors into blocks with their trees; the other columns travel along as a list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                values = scaled(block.column(0), scale, parts * width)
                trees = BallTrees.build(values.reshape(-1, parts, width).transpose(1, 0, 2))
                others = pa.ListArray.from_arrays([0, block.num_rows], block.column(1))
                yield pa.RecordBatch.from_arrays([others, pa.array([trees.to_bytes()])], names=["others", "trees"])
    return run


def _sums(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape), np.zeros(codebooks.shape[:2])
        for batch in batches:
            for data in batch.column(0):
                more_sums, more_counts = BallTrees.from_bytes(data.as_py()).assigned_sums(codebooks)
                sums, counts = sums + more_sums, counts + more_counts
        position, entry = np.nonzero(counts)
        for_each = [position, entry, counts[position, entry].astype(np.int64)]
        listed = pa.array(list(sums[position, entry].astype(np.int64)), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*map(pa.array, for_each), listed], names=["position", "entry", "n", "sums"])
    return run


def _coded(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes, error = BallTrees.from_bytes(batch.column(1)[i].as_py()).nearest(codebooks)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1).flatten(), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                    names=["others", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = 16,
                     entries: int = 64, rounds: int = 2, scale: float = 256) -> Codes:
    """Codes every vector by the nearest entry of each part's codebook.

    Components x become floor(scale * x), and all sums and distances are exact whole numbers.
    Codebooks start as the parts of the `entries` (256 at most) smallest ids and are replaced
    `rounds` times by the floored means of the parts nearest to them; unused entries stay, and
    ties go to the lower index.  `rows` has the input's columns without the vector, then `code`
    (one byte per part) and `error` (squared distances summed over parts), which replace columns
    of those names.

    Rows whose vector is null or has null or non-finite components are left out.  Shorter
    vectors are filled up with zeros, so that all have the length of the longest, rounded up to
    whole parts.  Rows without an id are coded but start no entry; repeated rows count each
    time.  An empty table gives no rows and empty codebooks.  Components too large for exact
    distances raise a ValueError.
    """
    spark = vectors.sparkSession
    kept = vectors.filter(is_complete(F.col(vector_column)))
    most = kept.agg(F.max(F.size(vector_column)).alias("size"), F.max(largest_component(F.col(vector_column))).alias("peak")).first()
    width = max(1, -(-(most["size"] or 0) // parts))
    if 4 * width * parts * ((most["peak"] or 0) * scale + 1) ** 2 * BLOCK >= EXACT:
        raise ValueError(f"components of {vector_column} reach {most['peak']}, too large for exact distances")
    first = kept.filter(F.col(id_column).isNotNull()).orderBy(id_column, vector_column).limit(entries)
    codebooks = whole_numbers(first, vector_column, scale, parts * width).reshape(-1, parts, width).transpose(1, 0, 2)

    names = [c for c in vectors.columns if c not in (vector_column, "code", "error")]
    others = F.struct(*[F.col(f"`{c}`") for c in names])
    packed = kept.select(F.col(vector_column).alias("vector"), others.alias("others"))
    of_block = T.StructType([T.StructField("others", T.ArrayType(packed.schema["others"].dataType)),
                             T.StructField("trees", T.BinaryType())])
    folder = work_dir(spark, "vector_blocks")
    packed.mapInArrow(_plant(parts, width, scale), of_block).write.parquet(folder)
    blocks = spark.read.schema(of_block).parquet(folder)
    for _ in range(rounds if codebooks.shape[1] else 0):
        added = blocks.select("trees").mapInArrow(_sums(codebooks), "position long, entry long, n long, sums array<long>")
        totals = added.groupBy("position", "entry").agg(
            F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(width)])
        codebooks = codebooks.copy()
        # One row per codebook entry, however many vectors there are.
        for position, entry, n, *sums in totals.collect():
            codebooks[position, entry] = [s // n for s in sums]
    of_row = T.StructType([T.StructField("others", packed.schema["others"].dataType),
                           T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return Codes(blocks.mapInArrow(_coded(codebooks), of_row).select("others.*", "code", "error"), codebooks.astype(np.int64))
