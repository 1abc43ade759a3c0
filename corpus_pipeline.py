"""Pipeline that turns raw documents into a tokenized training mix.

The stages are toxicity filtering, line deduplication, near-duplicate removal, source-weighted sampling and
tokenization. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
Every stage except the last preserves the columns of ``docs``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, size

from tastetrail.llm import bpe, line_dedup, near_dedup, queries, toxicity
from tastetrail.llm.mixing import Mix, MixConfig
from tastetrail.llm.tables import load_table
from tastetrail.session import create_session, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity(docs, queries.toxicity_training_labels(spark, sf_dir)),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, drop documents left empty, and recompute ``n_chars`` if present."""
    deduped_df = line_dedup.drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, based on 80% overlap of five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Copies keep the original id."""
    return Mix(
        docs, queries.cycling_weights(), MixConfig(whole_documents=True)
    ).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row of the mix, returning ``doc_id``, ``ids`` and ``n_tokens``."""
    return bpe.encode(docs, queries.multilingual_vocabulary()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage's output is written as Parquet to ``<output>/<stage>``, which must not exist yet, and read back
    by the next stage. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to a tokenized training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the results of all stages")
    args = parser.parse_args()
    encoded_df = run(create_session(), args.data_dir, args.output)
    encoded_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
