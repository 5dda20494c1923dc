"""Mixing sources to target weights along a time-varying curriculum.

Every source gets a target number of words.  Its weight changes linearly over training;
integrating that schedule gives its cumulative demand for words, and inverting the demand
gives each document copy the point in training at which it is due.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import checkpoint_root

#: Weights of the sources in code-point order of their names, null last, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words of the mix per word of the corpus.
MIX_RATIO = 1.5
#: Times a source, and so a document, may be taken.
MOST_EPOCHS = 2
#: Weight at the end of training over weight at its start, for each of SOURCE_WEIGHTS:
#: heavily weighted sources grow towards the end, light ones fade.
RAMPS = (2.0, 1.0, 0.5)

WORD = r"[^\x20\x09-\x0D]+"


def _repeating(values: tuple, place: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (place % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from `source` and `source_size` (one row per source).

    A target stops at MOST_EPOCHS times its source; what is left over is shared among the
    others by weight.  With sources ordered by limit over weight, the level at which the
    first k are full is a lower bound of the final level for each k and equal to it for
    one, so the largest of them is the level all unfilled sources share.
    """
    everything = Window.partitionBy(F.lit(1))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    ranked = (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", _repeating(SOURCE_WEIGHTS, F.col("place")))
        .withColumn("ramp", _repeating(RAMPS, F.col("place")))
        .withColumn("most", F.col("source_size") * float(MOST_EPOCHS))
        .withColumn("demand", F.sum("source_size").over(everything) * MIX_RATIO)
    )
    fuller = everything.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("demand") - F.coalesce(F.sum("most").over(fuller), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    return (
        ranked.withColumn("level", left / open_weight)
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target", "ramp")
    )


def mix_plan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source") -> DataFrame:
    """What the mix takes of every document, and when.

    Returns one row per input row: `id_column`, `size` (words), `source_size`, `target`,
    `taken` and `positions`, the points in training (0 to 1) of its copies; a document that
    is not taken has none.  A source taken 1.3 times gives every document once and some, in
    an order fixed by hashed id, once more; whole documents only, so a source misses its
    target by half a document at most.  Null texts have no words, a null source is a source
    of its own, and words of repeated rows count each time.  Reruns agree.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        F.col(id_column), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_column)).alias("order"),
    ).checkpoint()
    # About as many buckets as rows in each: neither a bucket nor the list of buckets is large.
    buckets = max(1, math.isqrt(sized.count()))
    sized = sized.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    per_bucket = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
    targets = source_targets(per_bucket.groupBy("source").agg(F.sum("words").alias("source_size")))
    places = starts.alias("a").join(targets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))).select(
        F.col("a.source").alias("of"), F.col("bucket").alias("in"), "start", "source_size", "target", "ramp"
    ).checkpoint()

    within = Window.partitionBy("source", "bucket").orderBy("order", id_column, "size")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    laid = (
        sized.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(places, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
        .withColumn("middle", F.col("start") + F.col("offset") + F.col("size") / 2)
    )
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    copies = whole + F.when(F.col("middle") <= F.col("target") - whole * F.col("source_size"), 1).otherwise(0)
    # A source without words has no target.
    share = lambda epoch: F.least(F.lit(1.0), F.try_divide(epoch * F.col("source_size") + F.col("middle"), F.col("target")))
    due = lambda y: F.when(F.col("ramp") == 1, y).otherwise(
        (F.sqrt(1 + (F.col("ramp") * F.col("ramp") - 1) * y) - 1) / (F.col("ramp") - 1))
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    return (
        laid.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.least(copies, F.lit(1))))
        .withColumn("positions", F.coalesce(
            F.transform(epochs, lambda e: due(F.coalesce(share(e), F.lit(0.0)))), F.array().cast("array<double>")))
        .select(id_column, "size", "source_size", "target",
                (F.col("copies") * F.col("size")).alias("taken"), "positions")
    )


def mixed_documents(docs: DataFrame, text_column: str = "text", source_column: str = "source",
                    position_column: str = "position") -> DataFrame:
    """The mix itself: every copy taken, with all columns and its `position`, in training order.

    Rows are recognised by all their columns, so ids may be null or repeat.
    """
    keyed = docs.withColumn("__key", F.xxhash64(*docs.columns))
    plan = mix_plan(keyed, "__key", text_column, source_column).groupBy("__key").agg(
        F.flatten(F.collect_list("positions")).alias("__positions"))
    return (
        keyed.dropDuplicates(["__key"]).join(plan, "__key").withColumn(position_column, F.explode("__positions"))
        .drop("__key", "__positions").repartitionByRange(position_column).sortWithinPartitions(position_column)
    )
