"""Predefined corpus queries. Each takes a Spark session and a data directory, and processes its full input table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    row_number,
    sha2,
    size,
)

from tastetrail.llm import (
    bpe,
    language_model,
    line_dedup,
    near_dedup,
    neighbours,
    quality,
    toxicity,
    url_filter,
)
from tastetrail.llm.minhash import MinHashConfig
from tastetrail.llm.mixing import Mix
from tastetrail.llm.page_labels import label_pages
from tastetrail.llm.tables import load_table
from tastetrail.operators.frames import create_local_df

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = multilingual_vocabulary(tokenizer_dir)
    return bpe.round_trip(load_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line spans from each document and report their positions."""
    return line_dedup.dedup_lines(load_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and n-gram models trained on 80% of the corpus."""
    scores = language_model.score_corpus(
        load_table(spark, data_dir, "documents"), training=~is_held_out(5)
    )
    return scores.withColumn("training", ~col("training")).withColumnRenamed(
        "training", "held_out"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on two thirds of the labels."""
    docs = load_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, toxicity_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id", is_held_out(3).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    return Mix(load_table(spark, data_dir, "documents"), cycling_weights()).usage()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = load_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where(col("vec_id") % 20 == 0), k=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the labels of pages on the same host."""
    pages, docs, labels = (
        load_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_filter.classify_urls(pages, rules, label_pages(pages, docs, labels))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard similarity threshold on five-word shingles."""
    return near_dedup.find_near_duplicates(
        load_table(spark, data_dir, "documents"), MinHashConfig(percent=85)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules calibrated for its language."""
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels")
    return quality.evaluate_quality(docs, labels, stratum=col("lang")).drop("stratum")


def is_held_out(n_folds: int) -> Column:
    """Return whether a document hashes to the holdout fold, one of ``n_folds``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labels").where(~is_held_out(3))


def cycling_weights() -> Column:
    """Assign weights 1, 2, 3, 1, ... to sources ordered by name, with nulls last."""
    return (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % 3 + 1


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )
