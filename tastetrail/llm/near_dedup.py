"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

Shingle sets that share a MinHash LSH band are candidates. They are prefiltered with odd sketches and verified
against the full sets. No step materializes all pairs in a group or drops a candidate:

1. Collapse documents with identical shingle sets into a single node.
2. Group nodes that share bands under a head node, and split each group into bounded-size chunks. Each task
   links one chunk plus its head. This resolves small groups and connects most of a large group of close duplicates.
3. For bands that still contain nodes from different chunks with no known connection, compare sketches in tiles.
   Verify the matches in one task per chunk pair, using only the matched nodes.
4. Emit only the edges needed to preserve each task's connected components, then merge them across the corpus.

Step 3 is quadratic in the number of documents that are mutually similar but fall below the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tastetrail.functions.vectors import from_matrix
from tastetrail.llm.batches import map_groups, rebatch
from tastetrail.llm.columns import document_key, index_range, text_or_empty
from tastetrail.llm.components import find_component_roots
from tastetrail.llm.minhash import (
    MinHashConfig,
    band_keys,
    min_hashes,
    odd_sketches,
    shingle_sets,
    sketch_distances,
    sketch_matrix,
)
from tastetrail.llm.skew import salted_join, with_group_aggregates
from tastetrail.session import checkpoint

NODES_PER_CHUNK = 1_024
# When sizing chunks, a node counts as one slot per this many shingles, rounded up.
SHINGLES_PER_SLOT = 1_024
# Small enough for a batch's shingles to stay in the CPU cache while MinHashes are computed.
TEXT_BYTES_PER_BATCH = 2**19


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    nodes_per_chunk: int = NODES_PER_CHUNK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Null texts and texts without words match
    nothing. Rows with duplicate ids are evaluated on their own text, and null ids sort first.
    ``nodes_per_chunk`` limits memory per task and does not affect the result.
    """
    clustered = _with_representatives(docs, config, nodes_per_chunk)
    is_kept = col("leader.doc_id").eqNullSafe(col("key.doc_id"))
    return clustered.select(
        "key.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, deduplicating rows with the same id and text."""
    representatives = (
        _with_representatives(docs, config, NODES_PER_CHUNK)
        .where("key = leader")
        .select("key")
    )
    tiebreaker = to_json(col("row").withField("text", lit("")))
    retained = docs.select(struct("*").alias("row"), document_key().alias("key")).join(
        representatives, "key", "left_semi"
    )
    ranked = retained.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    )
    return ranked.where("copy = 1").select("row.*")


def _with_representatives(
    docs: DataFrame, config: MinHashConfig, nodes_per_chunk: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the smallest key in its component as ``leader``."""
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    signatures = checkpoint(
        _compute_signatures(texts, config).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    first_row = F.min(struct("key", "node", "n_shingles", "bands", "sketch")).alias(
        "first"
    )
    nodes = checkpoint(
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(first_row)
        .select("digest", "first.*")
    )

    members = nodes.select("node", explode("bands").alias("band"))
    members = with_group_aggregates(
        members, "band", "node", col("size") > 1, size=count("*"), head=F.min("node")
    )
    node_heads = members.groupBy("node").agg(
        F.min("head").alias("head"), collect_list("band").alias("bands")
    )
    chunked = _with_chunks(
        checkpoint(nodes.drop("bands").join(node_heads, "node")), nodes_per_chunk
    )
    candidates = checkpoint(_with_shingles(chunked, texts, config))

    labels = checkpoint(_link_within_chunks(candidates, config))
    labelled = candidates.join(labels, "node")
    unresolved = _find_unresolved_candidates(labelled, config, nodes_per_chunk)
    tiles = labelled.join(unresolved, "node").select(
        "tile", "node", "label", "chunk", "sketch", "shingles"
    )
    roots = find_component_roots(labels.union(_link_tiles(tiles, config)))

    components = candidates.select("node", "digest", "key").join(roots, "node", "left")
    components = components.withColumn("root", coalesce("root", "node"))
    representatives = with_group_aggregates(
        components, "root", "node", leader=F.min("key")
    ).select("digest", "leader")
    digest_lookup = nodes.join(representatives, "digest", "left").select(
        "digest", coalesce("leader", "key").alias("leader")
    )
    joined = salted_join(
        signatures.select("node", "key", "n_shingles", "digest"),
        digest_lookup,
        "digest",
        "node",
        "left",
    )
    return joined.withColumn("leader", coalesce("leader", "key"))


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, TEXT_BYTES_PER_BATCH):
            doc_shingles = shingle_sets(batch["text"], config.shingle_words)
            signatures = min_hashes(doc_shingles, config)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in doc_shingles],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in doc_shingles
                    ],
                    "bands": from_matrix(band_keys(signatures, config)),
                    "sketch": [
                        sketch.tobytes() for sketch in odd_sketches(signatures, config)
                    ],
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        hash_batches,
        f"key {key_type}, n_shingles bigint, digest binary, bands array<bigint>, sketch binary",
    )


def _with_chunks(nodes: DataFrame, nodes_per_chunk: int) -> DataFrame:
    """Add a ``chunk`` column that hash-partitions nodes with the same ``head`` into bounded-size groups."""
    total_slots = F.sum(ceil(col("n_shingles") / SHINGLES_PER_SLOT))
    with_counts = with_group_aggregates(
        nodes, "head", "node", pieces=ceil(total_slots / nodes_per_chunk)
    )
    return with_counts.withColumn(
        "chunk", xxhash64("head", _node_bucket(col("pieces")))
    ).drop("pieces")


def _with_shingles(
    nodes: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Add ``shingles``, recomputed in a second pass for candidates only because they are larger than the text."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, TEXT_BYTES_PER_BATCH):
            serialized = [
                shingles.tobytes()
                for shingles in shingle_sets(batch["text"], config.shingle_words)
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(serialized)
            )

    with_text = nodes.join(texts, "key").dropDuplicates(["key"])
    return with_text.mapInArrow(
        shingle_batches,
        with_text.drop("text").schema.toNullable().add("shingles", "binary"),
    )


def _link_within_chunks(candidates: DataFrame, config: MinHashConfig) -> DataFrame:
    """Assign each ``node`` a provisional component ``label``: the id of a connected node, or its own id."""
    head_tiles = candidates.select(
        col("head").alias("node"), col("chunk").alias("tile")
    ).distinct()
    replicated_heads = candidates.join(head_tiles, "node").where("tile != chunk")
    tile_members = candidates.withColumn("tile", col("chunk")).unionByName(
        replicated_heads
    )
    node = col("node")
    tiles = tile_members.select(
        "tile", node, node.alias("label"), node.alias("chunk"), "sketch", "shingles"
    )
    # A head has the smallest id in every chunk it is replicated to, so only its own chunk can relabel it.
    return (
        _link_tiles(tiles, config)
        .groupBy(col("label").alias("node"))
        .agg(F.min("root").alias("label"))
    )


def _find_unresolved_candidates(
    labelled: DataFrame, config: MinHashConfig, nodes_per_chunk: int
) -> DataFrame:
    """Return each ``node`` that may have an edge to another component, with the ``tile`` in which to verify it."""
    members = labelled.select(
        "node", "label", "chunk", "sketch", explode("bands").alias("band")
    )
    label_stats = members.groupBy("band", "label").agg(
        count("*").alias("size"),
        F.min("chunk").alias("low"),
        F.max("chunk").alias("high"),
    )
    band_stats = label_stats.groupBy("band").agg(
        F.max(struct("size", "label")).label.alias("core"),
        ceil((F.sum("size") - F.max("size")) / nodes_per_chunk).alias("rows"),
        ceil(F.sum("size") / nodes_per_chunk).alias("columns"),
        (F.min("low") != F.max("high")).alias("is_spread"),
    )
    members = salted_join(
        members, band_stats.where("rows > 0 AND is_spread"), "band", "node"
    )

    def make_cell(row: Column, column: Column, is_query: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_query).alias("asks")
        )

    # A band's largest component needs no self-comparison, so only nodes outside it are queries. All nodes are targets.
    n_rows = col("rows")
    n_columns = col("columns")
    target_cells = transform(
        index_range(n_rows), lambda row: make_cell(row, _node_bucket(n_columns), False)
    )
    query_columns = index_range(when(col("label") != col("core"), n_columns))
    query_cells = transform(
        query_columns, lambda column: make_cell(_node_bucket(n_rows), column, True)
    )
    tiled = members.select(
        "band",
        "node",
        "label",
        "chunk",
        "sketch",
        inline(concat(target_cells, query_cells)),
    )
    max_distance = config.max_sketch_distance()
    schema = "node bigint, chunk bigint, other bigint"
    matches = map_groups(
        tiled,
        ["band", "row", "column"],
        lambda tile: _filter_by_sketch_distance(list(tile), max_distance),
        schema,
    )
    tile_id = xxhash64(least("chunk", "other"), greatest("chunk", "other"))
    return matches.select("node", tile_id.alias("tile")).distinct()


def _filter_by_sketch_distance(tile: list[tuple], max_distance: int) -> Iterator[tuple]:
    """Yield ``(node, chunk, other)`` for each other chunk with a differently labelled sketch within ``max_distance``."""
    queries = [row for row in tile if row.asks]
    targets = [row for row in tile if not row.asks]
    if not queries or not targets:
        return
    sketches = sketch_matrix([row.sketch for row in targets])
    labels, chunks = np.array([(row.label, row.chunk) for row in targets]).T
    is_candidate = np.array(
        [
            (sketch_distances(sketch, sketches) <= max_distance)
            & (labels != row.label)
            & (chunks != row.chunk)
            for row, sketch in zip(
                queries, sketch_matrix([row.sketch for row in queries]), strict=True
            )
        ]
    )
    for rows, other_rows, matches in (
        (queries, targets, is_candidate),
        (targets, queries, is_candidate.T),
    ):
        other_chunks = np.array([row.chunk for row in other_rows])
        for i in np.flatnonzero(matches.any(axis=1)):
            yield from (
                (rows[i].node, rows[i].chunk, other)
                for other in set(other_chunks[matches[i]].tolist())
            )


def _link_tiles(tiles: DataFrame, config: MinHashConfig) -> DataFrame:
    """Map each ``label`` in each tile to its ``root``, the smallest label connected to it within that tile."""
    return map_groups(
        tiles,
        ["tile"],
        lambda tile: _link_verified_pairs(list(tile), config),
        "label bigint, root bigint",
        ["node"],
    )


def _link_verified_pairs(tile: list[tuple], config: MinHashConfig) -> set[tuple]:
    """Link cross-chunk pairs that pass the sketch filter and exact Jaccard check, skipping already connected pairs."""
    labels, chunks = np.array([(row.label, row.chunk) for row in tile]).T
    sketches = sketch_matrix([row.sketch for row in tile])
    max_distance = config.max_sketch_distance()
    sizes = np.array([len(row.shingles) // 8 for row in tile])
    encoded = pa.array(
        np.frombuffer(b"".join(row.shingles for row in tile), np.uint64)
    ).dictionary_encode()
    shingle_ids = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    roots = labels.copy()
    shingle_mask = np.zeros(len(encoded.dictionary), bool)
    for i in range(len(tile) - 1):
        candidates = i + np.flatnonzero(
            (roots[i:] != roots[i]) & (chunks[i:] != chunks[i])
        )
        candidates = candidates[
            sketch_distances(sketches[i], sketches[candidates]) <= max_distance
        ]
        if not len(candidates):
            continue
        shingle_mask[shingle_ids[i]] = True
        hits = shingle_mask[
            np.concatenate([shingle_ids[j] for j in candidates.tolist()])
        ]
        shingle_mask[shingle_ids[i]] = False
        overlap = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        linked_roots = roots[
            [
                i,
                *candidates[
                    100 * overlap
                    >= config.percent * (sizes[i] + sizes[candidates] - overlap)
                ],
            ]
        ]
        roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return set(zip(labels.tolist(), roots.tolist(), strict=True))


def _node_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("node", lit("piece")), n_buckets)
