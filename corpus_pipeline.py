"""From raw documents to token files: language, near copies, benchmark leaks, mix, encoding.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which `run` writes as
Parquet and reads again as the documents of the next stage.  All stages but the last return
the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import curriculum, decontaminate, jaccard_join, jobs, language_mixture, token_files
from tripflow.session import work_dir

#: Share of a text that no known language explains, from which on it is rejected as noise.
MOST_NOISE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and ones that are mostly noise; fills in missing languages."""
    model = language_mixture.learn_languages(docs)
    found = language_mixture.identify_languages(docs, model, result_column="__found")
    noise = F.aggregate(
        F.filter("__found.mixture", lambda x: x["language"] == language_mixture.NOISE), F.lit(0.0), lambda s, x: s + x["share"])
    known = found.filter((F.col("__found.language") != language_mixture.UNKNOWN) & (noise <= MOST_NOISE))
    return known.withColumn("lang", F.coalesce("lang", "__found.language")).drop("__found")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares most of its five-word shingles."""
    keyed = docs.withColumn("__key", F.xxhash64(*docs.columns))
    groups = jaccard_join.similar_documents(keyed, id_column="__key")
    kept = groups.filter("__key = component_id").select("__key").distinct()
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.find_leaks(docs, benchmark, result_column="__leaks").filter("size(__leaks) = 0").drop("__leaks")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their weights, in training order."""
    return curriculum.mixed_documents(docs, position_column="__position").drop("__position")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes token files in training order and returns where each document stands in them.

    The documents come from Parquet files whose numbers and rows are in training order.
    """
    path = work_dir(spark, "token_files")
    order = [F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int"),
             F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    token_files.write_token_files(docs, path, jobs.default_tokenizer(), jobs.END_ID, order=order)
    return token_files.token_file_index(spark, path)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
