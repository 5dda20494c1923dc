"""Documents whose word n-gram sets have a high Jaccard similarity, exactly and without all pairs.

Shingles are ordered from rare to frequent.  Two sets can only be similar enough if they
share a shingle in their prefixes, the first few in that order; length, positional and
suffix filters drop most of the pairs that do, and the rest are compared once in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.bloom import possible_matches
from tripflow.llm.components import connected_components
from tripflow.llm.tokens import shingle_sets, text_slices
from tripflow.session import checkpoint_root

#: Cells in which shingles are counted; a cell's count stands for the frequency of its shingles.
#: It only decides the order, so sharing a cell costs time at most.
CELL_BITS = 20
_PART = 1 << 14
#: 64-bit words of a set's signature.  A bit tells whether the set has an odd number of shingles
#: whose hashes fall on it, so two signatures never differ in more bits than the sets in shingles.
SIGNATURE_WORDS = 16


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _cell_counts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(1 << CELL_BITS, dtype=np.int64)
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            sets = shingle_sets(texts, size)
            np.add.at(totals, _cells(np.concatenate(sets)), 1)
    parts = totals.reshape(-1, _PART).astype(np.int32)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(parts))), pa.array([x.tobytes() for x in parts])], names=["part", "counts"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = np.frombuffer(counts.as_buffer(), np.int32)
            totals[part] = totals.get(part, 0) + counts.astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int64()), pa.array([x.tobytes() for x in totals.values()], pa.binary())],
        names=["part", "counts"])


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How many documents have a shingle in each cell; the driver receives the fixed table of cells."""
    schema = "part long, counts binary"
    parts = texts.mapInArrow(partial(_cell_counts, size=size), schema).repartition("part").mapInArrow(_summed, schema)
    table = np.zeros(1 << CELL_BITS, dtype=np.int64).reshape(-1, _PART)
    for row in parts.collect():
        table[row["part"]] += np.frombuffer(row["counts"], np.int64)
    return table.ravel()


def _sketch(text: Column, frequencies, size: int, percent: int) -> Column:
    @F.arrow_udf("n long, content long, prefix array<long>, signature array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        counts, bits = frequencies.value, 64 * SIGNATURE_WORDS
        sizes, contents, prefixes, signatures = [], [], [], []
        for part in text_slices(texts):
            for shingles in shingle_sets(part, size):
                n = len(shingles)
                length = n - -(-n * percent // 100) + 1 if n else 0
                order = np.lexsort((shingles, counts[_cells(shingles)]))[:length]
                sizes.append(n)
                contents.append(np.bitwise_xor.reduce(shingles * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(7)) ^ shingles.sum(dtype=np.uint64))
                prefixes.append(shingles[order].view(np.int64))
                odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
                signatures.append(np.packbits(odd.astype(bool)).view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(np.array(contents, dtype=np.uint64).view(np.int64)),
             pa.array(prefixes, pa.list_(pa.int64())), pa.array(signatures, pa.list_(pa.int64()))],
            names=["n", "content", "prefix", "signature"])

    return sketch(text)


def _compared(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole shingle sets are similar enough."""
    for batch in batches:
        sides = [[s for part in text_slices(batch.column(name)) for s in shingle_sets(part, size)]
                 for name in ("text_a", "text_b")]
        same = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)], dtype=np.int64)
        total = np.array([len(a) + len(b) for a, b in zip(*sides)], dtype=np.int64)
        similar = pa.array(100 * same >= percent * (total - same))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(similar)


def _possible(percent: int) -> Column:
    """Length and positional filters for a shingle that two sets share at places `i` and `j`."""
    smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    most = F.least("i", "j") + F.least(F.col("n_a") - F.col("i"), F.col("n_b") - F.col("j"))
    return (100 * smaller >= percent * larger) & ((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b")))


def _near(percent: int) -> Column:
    """Suffix filter: whether the signatures of two sets leave room for few enough differences."""
    apart = sum(F.bit_count(F.col("signature_a")[i].bitwiseXOR(F.col("signature_b")[i])) for i in range(SIGNATURE_WORDS))
    return (100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


class _Comparison:
    """Compares candidate pairs of different shingle sets, each set through one document."""

    def __init__(self, sets: DataFrame, texts: DataFrame, size: int, percent: int):
        self.sets, self.texts, self.size, self.percent = sets, texts, size, percent

    def links(self, pairs: DataFrame) -> DataFrame:
        """The similar ones among distinct pairs (a, b) of set contents."""
        for side in "ab":
            own = self.sets.select(F.col("content").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("n", "signature", "row")))
            pairs = pairs.join(own, side)
        pairs = pairs.filter(_near(self.percent))
        pairs = pairs.select("a", "b", "row_a", "row_b").checkpoint()
        wanted = pairs.select(F.explode(F.array("row_a", "row_b")).alias("row")).distinct()
        texts = possible_matches(self.texts, "row", wanted).dropDuplicates(["row"]).checkpoint()
        for side in "ab":
            pairs = pairs.join(texts.select(F.col("row").alias(f"row_{side}"), F.col("text").alias(f"text_{side}")), f"row_{side}")
        return pairs.select("a", "b", "text_a", "text_b").mapInArrow(
            partial(_compared, size=self.size, percent=self.percent), "a long, b long").checkpoint()


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents connected by pairs that share `percent` of their united shingles.

    Returns `id_column`, `n_shingles` and `component_id`, the smallest id in the group, one row
    per input row.  A-Z are lower-cased and words end at ASCII white space.  A document with
    fewer words than a shingle has them all as its one shingle; without words or text it has
    none and is linked with nothing.  Documents with equal sets are one node of the graph, and
    nodes that are already connected are not compared again.  Ids are integers; of rows that
    repeat an id, or have none, each is treated as a document of its own.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    frequencies = spark.sparkContext.broadcast(_frequencies(texts.select("text"), shingle_words))
    # Texts are found again by their own hash, which unlike an id is never null.
    keyed = texts.withColumn("row", F.xxhash64("text", "id"))
    sketches = keyed.select("id", "row", _sketch(F.col("text"), frequencies, shingle_words, percent).alias("s"))
    sketches = sketches.select("id", "row", "s.*").checkpoint()
    sets = (
        sketches.filter("n > 0").groupBy("content")
        .agg(F.min("id").alias("first"), F.min(F.struct("row", "n", "signature")).alias("s"))
        .select("content", "first", "s.*").checkpoint()
    )

    places = sketches.select("content", "n", F.posexplode("prefix").alias("place", "shingle"))
    shared = places.groupBy("shingle").agg(F.min("content").alias("low"), F.max("content").alias("high"))
    shared = shared.filter("low < high").select("shingle").checkpoint()
    postings = possible_matches(places, "shingle", shared).distinct().checkpoint()

    # First compare each set with one other per shared shingle: this connects groups of near
    # copies with as many comparisons as they have members.  The one with the fewest rarer
    # shingles is taken, as it has the fewest changes of its own: most copies resemble it.
    comparison = _Comparison(sets, keyed.select("row", "text"), shingle_words, percent)
    hubs = postings.groupBy("shingle").agg(F.min(F.struct("place", "content", "n")).alias("hub")).checkpoint()
    stars = postings.join(hubs, "shingle").select(
        F.col("hub.content").alias("a"), F.col("hub.n").alias("n_a"), F.col("hub.place").alias("i"),
        F.col("content").alias("b"), F.col("n").alias("n_b"), F.col("place").alias("j"))
    stars = stars.filter("a != b").filter(_possible(percent)).select("a", "b").distinct().checkpoint()
    links = comparison.links(stars)

    # Then compare sets that share a shingle but are not connected yet.
    groups = connected_components(links).select(F.col("node").alias("content"), "component")
    open_postings = postings.join(groups, "content", "left").withColumn(
        "component", F.coalesce("component", "content")).checkpoint()
    split = open_postings.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    split = split.filter("low < high").select("shingle").checkpoint()
    open_postings = open_postings.join(split, "shingle").join(sets.select("content", "signature"), "content").checkpoint()
    sides = [open_postings.select("shingle", F.col("content").alias(c), F.col("n").alias(f"n_{c}"),
                                  F.col("signature").alias(f"signature_{c}"), F.col("place").alias(p), F.col("component").alias(f"in_{c}"))
             for c, p in (("a", "i"), ("b", "j"))]
    others = sides[0].join(sides[1], "shingle").filter("a < b and in_a != in_b").filter(_possible(percent) & _near(percent))
    # All shingles that two open prefixes share are here.  After the last one, the sets can have
    # no more in common than the shorter rest.
    others = others.groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("same"), F.max("i").alias("i"), F.max("j").alias("j"))
    most = F.col("same") + F.least(F.col("n_a") - F.col("i"), F.col("n_b") - F.col("j")) - 1
    others = others.filter((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b")))
    others = others.select("a", "b").join(stars, ["a", "b"], "left_anti")
    links = links.union(comparison.links(others))

    # Components are named by the smallest id of any of their documents.
    groups = connected_components(links).select(F.col("node").alias("content"), "component")
    named = sets.join(groups, "content", "left").withColumn("component", F.coalesce("component", "content"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id")).checkpoint()
    named = named.select("content", "component").join(names, "component").select("content", "component_id").checkpoint()
    return sketches.select("id", "n", F.when(F.col("n") > 0, F.col("content")).alias("content")).join(
        named, "content", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
