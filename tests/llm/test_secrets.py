"""What the judgement of secrets is learned from."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripflow.llm.personal_data import find_personal_data


def test_rare_examples_in_a_large_table_count(spark):
    """Made-up texts and passwords: the few that show a secret are the last ones by the hash of their place."""
    rows = spark.range(0, 24_000, 1, 1)
    last = F.xxhash64("id") > int(0.85 * 2**63)
    password = F.concat(F.lit("password="), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 24))
    docs = rows.select(F.col("id").alias("doc_id"), F.when(last, password).otherwise("7 internationalisation").alias("text"))
    found = find_personal_data(docs).withColumn("secret", F.exists("added", lambda x: x["kind"] == "secret"))
    joined = found.join(docs, "doc_id").groupBy(F.col("text").startswith("password").alias("shown")).agg(
        F.avg(F.col("secret").cast("int")).alias("share"))
    shares = {r["shown"]: r["share"] for r in joined.collect()}
    assert shares[True] > 0.95 and shares[False] == 0
