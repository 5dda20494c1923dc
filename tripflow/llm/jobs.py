"""One function per corpus job: reads the tables of a folder and applies one operator to all of them."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (
    backoff_model, curriculum, decontaminate, exact_dedup, html_content, jaccard_join, language_mixture, license_scan,
    periodic_runs, personal_data, product_search, token_files,
)
from tripflow.llm.vector_codes import compress_vectors
from tripflow.operators.zones import bounded_broadcast
from tripflow.session import checkpoint_root, work_dir

#: Id that ends every document in the token files.
END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(divisor: int, held: int) -> Column:
    """Whether a document is held out, by a checksum of its id; one without an id never is."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == held, F.lit(False))


def default_tokenizer() -> str:
    """Definition of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _remainder(4, 2))
    model = language_mixture.learn_languages(docs.filter("not held_out"))
    found = language_mixture.identify_languages(docs.select("doc_id", "held_out", "text"), model, result_column="found")
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.mixture")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of its words they have."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under an n-gram model of four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", _remainder(5, 1).alias("held_out"), "text")
    docs = docs.withColumn("training", ~F.col("held_out"))
    return backoff_model.score_texts(docs, "training").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names, and where."""
    found = license_scan.scan_licences(_table(spark, data_dir, "documents").select("doc_id", "text"))
    families, notices, places = (F.col(f"licence.{c}") for c in ("families", "notices", "phrases"))
    return found.select(
        "doc_id", "licence.n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(families), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(families, notices)), ",").alias("labels"), "licence.score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token ids and reports where each stands in the files."""
    path = work_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, default_tokenizer(), END_ID)
    return token_files.token_file_index(spark, path)


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = html_content.extract_main_text(_table(spark, data_dir, "pages"), result_column="main")
    return found.select("page_id", "url", F.col("main").alias("text"), F.length("main").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mix takes every document, and when."""
    return curriculum.mix_plan(_table(spark, data_dir, "documents"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in every document."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    every = F.concat("certain", "added")
    in_order = F.concat(*[F.array_sort(of_kind(every, kind)) for kind in (*personal_data.KINDS, "secret")])
    counts = [F.size(of_kind("certain", kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("certain")).cast("binary"), 256).alias("base_sha256"),
                        written(in_order).alias("spans"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compressed code of every vector, with its error and that of all vectors of its label."""
    rows, codebooks = compress_vectors(_table(spark, data_dir, "embeddings"))
    checkpoint_root(spark)
    rows = rows.select("vec_id", "label", "code", "error").checkpoint()
    by_label = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    written = ",".join(map(str, codebooks.reshape(-1)))
    return rows.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(written.encode()).hexdigest()).alias("codebooks_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return product_search.best_partners(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per document, how many stretches repeat periodically, the strongest one, and digests of the rest."""
    found = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))
    runs = F.col("repeats.runs")
    lines = F.array_join(F.transform(runs, lambda r: F.concat(
        r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return found.withColumn("top", periodic_runs.strongest_run(runs)).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("repeats.collapsed").cast("binary"), 256).alias("collapsed_sha256"))
