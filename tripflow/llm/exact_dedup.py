"""Exact duplicates: a two-pass Bloom filter decides which digests need a shuffle.

The first pass counts how many rows fall on each cell of a Bloom filter of fixed size and
keeps the cells hit more than once.  The second pass sends a row on to grouping only if
all its cells are among those; every other text is certainly unique and stays where it is.
A false positive costs a shuffled digest, never a wrong answer.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.bloom import cells_of, masks, with_membership
from tripflow.session import checkpoint_root


def normalised(text: Column) -> Column:
    """The text with A-Z (and nothing else) lower-cased; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Returns `id_column`, `keep_id`, `group_size`, `kept` and `text_sha256`, one row per
    input row.  The largest id stays; a null id is smaller than any other, and of rows
    that repeat an id exactly one is kept.  Null texts equal empty ones.  Other columns
    are not read, so their names cannot clash.  An empty input gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    digest = F.sha2(normalised(F.col(text_column)).cast("binary"), 256)
    digests = docs.select(
        F.col(id_column), digest.alias("text_sha256"), F.monotonically_increasing_id().alias("row")
    ).checkpoint()
    repeated = digests.select(F.explode(cells_of(F.col("text_sha256"))).alias("cell"))
    repeated = masks(repeated.groupBy("cell").count().filter("count > 1"))
    tested = with_membership(digests, F.col("text_sha256"), repeated, "maybe").checkpoint()

    candidates = tested.filter("maybe")
    groups = (
        candidates.groupBy("text_sha256")
        .agg(F.max(F.struct(F.col(id_column).alias("id"), "row")).alias("stays"), F.count("*").alias("group_size"))
        .checkpoint()
    )
    grouped = candidates.join(groups, "text_sha256").select(
        id_column, F.col("stays.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256")
    alone = tested.filter("not maybe").select(
        id_column, F.col(id_column).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    return alone.unionByName(grouped)
