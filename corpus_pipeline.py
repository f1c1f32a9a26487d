"""From raw documents to token ids: each stage reads what the stage before it kept.

Every stage reads whole texts of any length, keeps all columns whatever their names, and
gives no rows for an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm import bpe, decontaminate, language_id, ngram_join, quality_classifier, queries
from lakekit.session import work_dir

#: Texts below this score have hardly an n-gram of any learned language. Texts of fewer
#: characters have too few n-grams to say so.
LEAST_LANGUAGE_SCORE, LEAST_LANGUAGE_CHARS = 0.2, 20


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows beside the columns that a stage reads, so that no column is mistaken for a stage's own."""
    read = [c for c in ("doc_id", "text", "source", "lang") if c in docs.columns]
    return docs.select(F.struct("*").alias("row"), *read)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language known from the documents' own labels.

    All are kept if the labels tell no language."""
    model = language_id.learn(docs)
    if not model.languages:
        return docs
    named = language_id.identify(_rows(docs), model, keep=["row"])
    known = (F.col("score") >= LEAST_LANGUAGE_SCORE) | (F.length("row.text") < LEAST_LANGUAGE_CHARS)
    return named.filter((F.col("lang_pred") != language_id.UNKNOWN) & known).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_classifier.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_classifier.score_quality(_rows(docs), model, keep=["row"]).filter("quality_score >= 0.5").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Of rows that repeat an id one is kept. Rows without an id are all kept."""
    groups = ngram_join.near_duplicates(docs)
    extra = groups.filter("component_id <> doc_id").select("doc_id")
    kept = docs.filter("doc_id is not null").join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).union(docs.filter("doc_id is null"))


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    marked = decontaminate.mark_leaks(_rows(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=["row"])
    return marked.filter(F.size("leaks") == 0).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining documents."""
    return bpe.encode(docs, queries.ranks_path())


STAGES = [
    ("language identification", known_language),
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", no_benchmark),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared folder first."""
    path, docs = work_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
