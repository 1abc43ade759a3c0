"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

1. A word budget is allocated to sources by weight. Each source is capped at ``max_epochs`` epochs, and
   any shortfall is redistributed to the other sources.
2. The budget is split into equal-sized blocks. Each block is assigned to the source with the highest
   quotient ``target / (2 * allocated blocks + 1)``. Output shards are filled in that order, so every
   shard gets integer quotas proportional to the mix.
3. Each source's documents are concatenated in a seeded order, once per epoch, and its quotas select
   consecutive blocks from that sequence. No document is repeated until all others have been used.

A null source is treated as a separate source. Documents without words and sources with a null, zero or
negative weight are never sampled. Duplicate rows count as separate documents. Ties between quotients are
broken by source name. The mix is deterministic for the same rows and seed, regardless of partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    nanvl,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tastetrail.llm.columns import first_words, text_or_empty, with_computed, words
from tastetrail.session import checkpoint, get_shuffle_partitions

# Block size is reduced until the smallest target spans this many blocks, limiting rounding error to about 1%.
MIN_BLOCKS_PER_SOURCE = 100
STRIPES_PER_PARTITION = 8


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. The word budget is ``budget_share`` times the corpus word count.

    A source's last block usually ends mid-document. That document is truncated by default. With
    ``whole_documents``, it is kept in full if at least half of it was selected, and dropped otherwise.
    """

    budget_share: float = 1.0
    max_epochs: int = 3
    max_block_words: int = 2_048
    shards: int = 256
    whole_documents: bool = False
    seed: int = 7

    def __post_init__(self):
        if (
            self.budget_share < 0
            or min(self.max_epochs, self.max_block_words, self.shards) < 1
        ):
            raise ValueError(
                "The budget cannot be negative, and epochs, block words and shards start at 1."
            )


class Mix:
    """A weighted mix of documents by ``source``. ``weight`` is an expression over the table of distinct sources."""

    def __init__(
        self, docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
    ):
        self._config = config
        sort_hash = xxhash64(lit(config.seed), "doc_id", "text")
        # A stripe is a hash range. Computing running sums per stripe keeps a large source from skewing one task.
        stripe_bits = (
            STRIPES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
        ).bit_length()
        self._docs = docs.select(
            struct("*").alias("row"),
            "doc_id",
            struct("source").alias("origin"),
            F.size(words(text_or_empty())).cast("bigint").alias("size"),
            sort_hash.alias("draw"),
            shiftright(sort_hash, 64 - stripe_bits).alias("stripe"),
        )
        self._stripes = checkpoint(
            self._docs.groupBy("origin", "stripe").agg(
                F.sum("size").alias("stripe_size")
            )
        )
        self._sources = checkpoint(
            _with_blocks(_compute_source_targets(self._stripes, weight, config), config)
        )
        self._quotas = checkpoint(_apportion(self._sources, config.shards))

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` (of ``block_words`` words) per ``shard`` and ``source`` with a target."""
        return self._quotas.select("shard", "origin.source", "blocks", "block_words")

    def usage(self) -> DataFrame:
        """Return each document's ``size`` in words, words ``taken``, and its source's ``source_size`` and ``target``."""
        sampled_words = aggregate(
            "copies.words", lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return self._placed().select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "origin.source",
        )

    def copies(self) -> DataFrame:
        """Return one row per sampled copy, with its starting ``shard``, ``epoch`` and ``document``."""
        # Bin blocks into cells of about one quota each to turn the shard range lookup into an equi-join.
        cells = expr(
            "sequence(first_block DIV cell_blocks, (first_block + blocks - 1) DIV cell_blocks)"
        )
        ranges = self._quotas.where("blocks > 0").withColumn("cell", explode(cells))
        samples = self._uses().selectExpr(
            "*", "start DIV block_words AS block", "block DIV cell_blocks AS cell"
        )
        joined = samples.join(
            ranges.select("origin", "cell", "shard", "first_block", "blocks"),
            ["origin", "cell"],
        )
        return joined.where("block - first_block BETWEEN 0 AND blocks - 1").select(
            "shard", "epoch", "document"
        )

    def documents(self) -> DataFrame:
        """Return the mix with the input schema. Documents sampled more than once repeat with the same ID."""
        return self._uses().select("document.*")

    def _uses(self) -> DataFrame:
        samples = self._placed().select(
            "row", "origin", "size", "block_words", "cell_blocks", inline("copies")
        )
        text = col("row.text")
        truncated_text = when(
            col("words") < col("size"), first_words(text, col("words"))
        ).otherwise(text)
        return samples.withColumn(
            "document", col("row").withField("text", truncated_text)
        )

    def _placed(self) -> DataFrame:
        """Add each document's ``copies``: ``epoch``, ``start`` offset in the source sequence, and sampled ``words``."""
        selected = self._quotas.groupBy("origin").agg(
            F.sum(col("blocks") * col("block_words")).alias("selected")
        )
        stripes = self._stripes.withColumn(
            "offset", _exclusive_prefix_sum("stripe_size", ["origin"], ["stripe"])
        )
        stripes = stripes.join(self._sources.join(selected, "origin", "left"), "origin")
        start = col("offset") + _exclusive_prefix_sum(
            "size", ["origin", "stripe"], ["draw", "doc_id", "size"]
        )
        size = col("size")

        def build_copy(epoch: Column) -> Column:
            copy_start = epoch * col("source_size") + col("start")
            sampled_words = least(size, coalesce("selected", lit(0)) - copy_start)
            if self._config.whole_documents:
                sampled_words = when(2 * sampled_words >= size, size).otherwise(0)
            return struct(
                epoch.alias("epoch"),
                copy_start.alias("start"),
                sampled_words.alias("words"),
            )

        copies = transform(
            sequence(lit(0), lit(self._config.max_epochs - 1)), build_copy
        )
        docs_with_offsets = self._docs.join(stripes, ["origin", "stripe"]).withColumn(
            "start", start
        )
        return with_computed(
            docs_with_offsets, copies=F.filter(copies, lambda copy: copy.words > 0)
        )


def _compute_source_targets(
    stripes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(cap, weight * level)`` for a shared level.

    Sources saturate in order of ``cap / weight``. Each source's candidate level is the remaining budget over
    the remaining weight, assuming all earlier sources are capped. The shared level is the largest candidate.
    """
    sizes = stripes.groupBy("origin").agg(F.sum("stripe_size").alias("source_size"))
    sources = sizes.withColumn("source", col("origin.source")).withColumn(
        "weight", weight.cast("double")
    )
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    cap = col("cap")
    sources = sources.withColumn(
        "cap", when(weight > 0, config.max_epochs * col("source_size")).otherwise(0)
    )
    order_by = [try_divide(cap, weight), "origin"]
    global_window = Window.partitionBy()
    remaining_budget = config.budget_share * F.sum("source_size").over(
        global_window
    ) - _exclusive_prefix_sum("cap", [], order_by)
    remaining_weight = F.sum(weight).over(global_window.orderBy(*map(desc, order_by)))
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    levels = sources.withColumn("level", try_divide(remaining_budget, remaining_weight))
    return levels.select(
        "origin", "source_size", least(cap, weight * level).alias("target")
    )


def _with_blocks(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Add the block size, the total block count and each source's share of the blocks."""
    target = col("target")
    global_window = Window.partitionBy()
    raw_block_words = floor(
        F.min(when(target > 0, target)).over(global_window) / MIN_BLOCKS_PER_SOURCE
    )
    block_words = least(greatest(raw_block_words, lit(1)), lit(config.max_block_words))
    return targets.withColumns(
        {
            "block_words": block_words,
            "all_blocks": F.round(F.sum(target).over(global_window) / block_words).cast(
                "bigint"
            ),
            "share": try_divide(target, F.sum(target).over(global_window)),
            "rivals": count_if(target > 0).over(global_window),
            "cell_blocks": floor(target / block_words / config.shards) + 1,
        }
    )


def _apportion(sources: DataFrame, n_shards: int) -> DataFrame:
    """Return the number of ``blocks`` and the ``first_block`` index for each source and shard.

    A quota is the increase in a source's cumulative allocation since the previous shard. With ``n`` blocks and
    ``r`` sources, Sainte-Laguë gives each source its rounded share of some number within ``r / 2`` of ``n``.
    This bound guarantees most of the allocation, so only a few quotients per source need to be ranked.
    """
    share = col("share")
    slack = col("rivals") / 2
    shard_window = Window.partitionBy("shard")
    source_shards = sources.where("target > 0").withColumn(
        "shard", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    cum_blocks = expr(f"all_blocks * (shard + 1) DIV {n_shards}")
    source_shards = source_shards.withColumn(
        "sure", greatest(floor(share * (cum_blocks - slack)) - 1, lit(0))
    )
    source_shards = source_shards.withColumn(
        "open", cum_blocks - F.sum("sure").over(shard_window)
    )
    candidates = source_shards.withColumn(
        "held", explode(sequence("sure", ceil(share * (cum_blocks + slack))))
    )
    rank = row_number().over(
        shard_window.orderBy(desc(col("target") / (2 * col("held") + 1)), "origin")
    )
    totals = (
        candidates.withColumn("wins", rank <= col("open"))
        .groupBy("origin", "shard", "block_words", "cell_blocks")
        .agg((F.min("sure") + count_if("wins")).alias("won"))
    )
    previous_total = lag("won", 1, 0).over(
        Window.partitionBy("origin").orderBy("shard")
    )
    return totals.withColumns(
        {"first_block": previous_total, "blocks": col("won") - previous_total}
    )


def _exclusive_prefix_sum(
    column: str, partition_by: list[str], order_by: list[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(column).over(window) - col(column)
