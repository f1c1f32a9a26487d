"""Ready-made corpus jobs over the documents, pages and benchmark tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm import bpe, decontaminate, language_id, license_templates, ngram_join, quality_classifier, quality_ledger, secret_scan, token_lengths, warc
from lakekit.session import work_dir

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements and failed rules of every document, with the current policy's verdict."""
    ledger = quality_ledger.rule_ledger(_table(spark, folder, "documents"))
    passed = quality_ledger.apply_policy(ledger, quality_ledger.POLICIES["base"], "passed")
    return quality_ledger.apply_policy(passed, quality_ledger.POLICIES["v1"]).withColumn("base_failed", ~F.col("passed")).drop("passed")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, then list what the archives hold."""
    path = work_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    pages = warc.reassemble(warc.read_records(spark, path))
    digest = F.when(F.col("type") == "revisit", F.col("digest")).otherwise(F.sha2("payload", 256))
    return pages.select(
        F.col("key").cast("long").alias("page_id"),
        F.col("length").alias("payload_bytes"),
        digest.alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its edit distance."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near duplicates."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents that language models are tested on, a quarter of all by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = language_id.learn(docs.filter(~held_out()))
    return language_id.identify(docs.withColumn("held_out", held_out()), model, keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document, and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents")
    model = quality_classifier.learn(docs, _table(spark, folder, "labels"))
    return quality_classifier.score_quality(docs, model, keep=["doc_id"]).withColumn("kept", F.col("quality_score") >= 0.5)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    return bpe.encode(_table(spark, folder, "documents"), ranks_path(), keep_ids=False)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names."""
    return license_templates.license_scan(_table(spark, folder, "documents"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by encoded length, with what each context limit would keep."""
    return token_lengths.length_histogram(token_lengths.encoded_lengths(_table(spark, folder, "documents"), ranks_path()))


#: Kinds of secrets that are counted one by one.
COUNTED_SECRETS = ("assign", "access", "hex")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in every document, with counts and a digest of the common kinds."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    common = F.filter("secrets", lambda s: s["kind"].isin(*COUNTED_SECRETS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)).alias(kind) for kind in COUNTED_SECRETS]
    counts = [(F.size("secrets") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(COUNTED_SECRETS, counts)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed(common), 256).alias("base_sha256"), secret_scan.listed(F.col("secrets")).alias("spans"))
