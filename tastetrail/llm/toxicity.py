"""Toxicity scoring with a factorization machine over hashed terms.

Terms are lowercased words and their stems, hashed to 32 bits. Features are binary, so a term contributes
equally regardless of document length. Pairwise interactions capture terms that are toxic only in
combination, such as an insult that co-occurs with the name of a group.
"""

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    xxhash64,
)

from tastetrail.functions.vectors import from_matrix
from tastetrail.llm.batches import release_memory, slice_by_size
from tastetrail.llm.columns import text_or_empty
from tastetrail.llm.factorization import (
    FEATURES_PER_BATCH,
    Examples,
    FactorizationMachine,
    DiskBackedExamples,
)
from tastetrail.llm.minhash import MinHashConfig, band_keys, min_hashes
from tastetrail.session import checkpoint

THRESHOLD = 0.7
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
STEM_LENGTH = 4
# A few bands are enough because each text only needs to match most of its near-duplicates.
NEAR_DUPLICATE_CONFIG = MinHashConfig(
    percent=80, samples=128, max_bands=16, miss_rate=0.1
)


@dataclass(frozen=True)
class ToxicityConfig:
    """Training settings. Training uses all terms from a seeded sample of at most ``max_examples`` labelled texts.

    ``rank`` is the number of latent factors per term; 0 gives a linear model. ``l1`` regularizes the linear
    weights, and ``l2`` regularizes the factors.
    """

    max_examples: int = 50_000
    rank: int = 4
    l1: float = 0.3
    l2: float = 3.0
    seed: int = 7


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine whose feature ``i`` corresponds to the term hash ``terms[i]``."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text_col: str = "text") -> Column:
        """Return the toxicity probability of ``text_col``. Null and empty texts score like texts with no known terms."""

        @arrow_udf("double")
        def toxicity(hashes: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(_build_examples(hashes, self.terms))
            )

        return toxicity(hashed_terms(text_or_empty(text_col)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train a toxicity model on the documents in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null ids and labels are ignored, and texts with the same terms and label are deduplicated. Near-duplicates
    with the same label are downweighted to a combined weight of about 1. With only one class, all texts score
    close to that label; with no labels, they score 0.5. Training runs on the driver, with the sample spilled to
    a temporary file and its vocabulary held in memory.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sample = valid_labels.orderBy(xxhash64(lit(config.seed), "doc_id"), "toxic").limit(
        config.max_examples
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    hashes = sort_array(hashed_terms(text_or_empty())).alias("hashes")
    sort_key = xxhash64("hashes", "toxic")
    deduplicated = checkpoint(
        labelled.select("toxic", hashes).distinct().withColumn("order", sort_key)
    )
    # This limit only takes effect when different texts share a labelled id.
    max_sort_key = (
        deduplicated.select("order")
        .orderBy("order")
        .limit(config.max_examples)
        .agg(F.max("order"))
        .first()[0]
    )
    training_set = deduplicated.where(col("order") <= lit(max_sort_key))
    terms = np.sort(
        training_set.select(explode("hashes").alias("term"))
        .distinct()
        .toArrow()["term"]
        .to_numpy()
    )
    with tempfile.TemporaryFile() as spill_file:
        examples = DiskBackedExamples(spill_file, len(terms))
        targets, sample_weights = _collect_examples(training_set, terms, examples)
        model = FactorizationMachine.fit(
            examples,
            targets,
            sample_weights,
            config.rank,
            config.l1,
            config.l2,
            config.seed,
        )
    release_memory()
    # Prune terms whose weight and factors are all exactly zero, since they cannot affect any score.
    nonzero = (model.weights != 0) | model.factors.any(axis=0)
    return ToxicityModel(
        terms[nonzero],
        model._replace(
            weights=model.weights[nonzero], factors=model.factors[:, nonzero]
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents that score below ``threshold``, without a shuffle."""
    return docs.where(model.score() < threshold)


def hashed_terms(text: Column) -> Column:
    """Return the distinct hashes of a text's words and their prefixes, which act as stems for inflected forms."""
    tokens = array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))
    hash_pairs = transform(
        tokens,
        lambda word: array(F.hash(word), F.hash(word.substr(1, STEM_LENGTH), lit("-"))),
    )
    return array_distinct(flatten(hash_pairs))


def _collect_examples(
    training_set: DataFrame, terms: np.ndarray, examples: DiskBackedExamples
) -> tuple[np.ndarray, np.ndarray]:
    """Stream rows into ``examples`` as indices into the sorted ``terms``. Return their labels and sample weights."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(batch["hashes"]).to_numpy(), FEATURES_PER_BATCH
            ):
                term_sets = [
                    hashes.values.to_numpy().view(np.uint32)
                    for hashes in batch["hashes"][row_slice]
                ]
                bands = from_matrix(
                    band_keys(
                        min_hashes(term_sets, NEAR_DUPLICATE_CONFIG),
                        NEAR_DUPLICATE_CONFIG,
                    )
                )
                serialized = [hashes.tobytes() for hashes in term_sets]
                yield pa.record_batch(
                    {
                        "toxic": batch["toxic"][row_slice],
                        "bands": bands,
                        "hashes": serialized,
                    }
                )

    # Sort the examples so that training is exactly reproducible.
    serialized_rows = training_set.orderBy("order").mapInArrow(
        serialize_batches, "toxic boolean, bands array<bigint>, hashes binary"
    )
    toxic_flags, bands = [], []
    for row in serialized_rows.toLocalIterator():
        examples.append(np.searchsorted(terms, np.frombuffer(row.hashes, np.int32)))
        toxic_flags.append(row.toxic)
        bands.append(np.array(row.bands))
    labels = np.array(toxic_flags, bool)
    return labels, 1 / _count_near_duplicates(np.array(bands), labels)


def _count_near_duplicates(bands: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return, for each text, the size of the largest group that shares its label and one of its MinHash bands."""
    duplicate_counts = np.ones(len(labels))
    for keys in bands.T:
        _, bucket_ids, bucket_sizes = np.unique(
            keys ^ labels, return_inverse=True, return_counts=True
        )
        duplicate_counts = np.maximum(duplicate_counts, bucket_sizes[bucket_ids])
    return duplicate_counts


def _build_examples(hashes: pa.Array, terms: np.ndarray) -> Examples:
    feature_indices = pc.index_in(hashes.flatten(), value_set=pa.array(terms))
    row_indices = pc.list_parent_indices(hashes).filter(feature_indices.is_valid())
    return Examples(
        row_indices.to_numpy(), feature_indices.drop_null().to_numpy(), len(hashes)
    )
