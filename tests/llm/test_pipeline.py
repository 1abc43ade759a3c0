from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tastetrail.llm import bpe
from tastetrail.llm.tables import load_table
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import make_edge_case_documents, with_conflicting_columns


def test_each_stage_processes_full_output_of_previous_stage(
    spark, typical_dir, tmp_path, vocabulary
):
    encoded = corpus_pipeline.run(spark, typical_dir, str(tmp_path))
    docs = load_table(spark, typical_dir, "documents")
    outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.dtypes == docs.dtypes for output in outputs)
    non_toxic, line_deduped, near_deduped, mixed = (
        sorted(output.collect()) for output in outputs
    )

    toxic_labels = dict(
        load_table(spark, typical_dir, "labels").select("doc_id", "toxic").collect()
    )
    before = Counter(toxic_labels.values())
    after = Counter(toxic_labels.get(doc.doc_id) for doc in non_toxic)
    assert after[1] < 0.3 * before[1]
    assert after[0] > 0.97 * before[0]

    texts = brute_force.deduplicate_lines(doc.text for doc in non_toxic)
    expected = [
        (doc.doc_id, text, len(text))
        for doc, text in zip(non_toxic, texts, strict=True)
        if text.strip()
    ]
    assert [(doc.doc_id, doc.text, doc.n_chars) for doc in line_deduped] == expected

    canonical_ids = {
        doc_id
        for doc_id, *_, is_kept in brute_force.near_duplicates(line_deduped, 80)
        if is_kept
    }
    assert near_deduped == [doc for doc in line_deduped if doc.doc_id in canonical_ids]

    assert set(mixed) < set(near_deduped)
    assert 1 < max(Counter(mixed).values()) <= 3
    decoded = encoded.select(
        "doc_id", bpe.decode(spark, col("ids"), vocabulary).cast("string")
    )
    assert_same_rows(decoded, [(doc.doc_id, doc.text) for doc in mixed])


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, table, tmp_path, rows
):
    table("labels", [(None, None, None), (7, 1, 0), (7, 1, 0)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = input_df = with_conflicting_columns(table("documents", rows))
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert docs.columns == ["doc_id", "ids", "n_tokens"]
    assert (docs.count() > 0) == bool(rows)
