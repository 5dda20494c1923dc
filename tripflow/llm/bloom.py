"""Bloom filters as small tables of bit masks, built and tested with DataFrame operations."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of a filter.  64 cells share a row of the mask table, which is broadcast and never
#: exceeds FILTER_CELLS / 64 rows (about one million), whatever the corpus holds.  A crowded
#: filter lets more rows through; it never loses one.
FILTER_CELLS = 1 << 26
FILTER_HASHES = 2


def cells_of(key: Column) -> Column:
    """The cells that stand for a key, as an array."""
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(i)), F.lit(FILTER_CELLS)) for i in range(FILTER_HASHES)])


def masks(cells: DataFrame) -> DataFrame:
    """The filter that has exactly the bits of column `cell` set."""
    return cells.groupBy(F.shiftright("cell", 6).alias("slot")).agg(
        F.expr("bit_or(shiftleft(1L, cast(cell & 63 as int)))").alias("mask"))


def with_membership(rows: DataFrame, key: Column, table: DataFrame, result_column: str) -> DataFrame:
    """`rows` with a flag that is false only if the key is certainly not in the filter."""
    tested, hits, own = rows.withColumn("__cells", cells_of(key)), [], []
    for i in range(FILTER_HASHES):
        slot, mask = f"__slot{i}", f"__mask{i}"
        cell = F.col("__cells")[i]
        side = F.broadcast(table.select(F.col("slot").alias(slot), F.col("mask").alias(mask)))
        tested = tested.join(side, F.shiftright(cell, 6) == F.col(slot), "left")
        hits.append(F.coalesce(F.getbit(F.col(mask), (cell.bitwiseAND(F.lit(63))).cast("int")) == 1, F.lit(False)))
        own += [slot, mask]
    return tested.withColumn(result_column, reduce(and_, hits)).drop("__cells", *own)


def possible_matches(rows: DataFrame, key_column: str, keys: DataFrame) -> DataFrame:
    """`rows` without most of those whose key isn't in the first column of `keys`."""
    table = masks(keys.select(F.explode(cells_of(F.col(keys.columns[0]))).alias("cell")))
    return with_membership(rows, F.col(key_column), table, "__maybe").filter("__maybe").drop("__maybe")
