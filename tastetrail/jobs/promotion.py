"""Retrain the recommender and promote it only if it outperforms the current model."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from tastetrail.functions.measures import mae, rmse
from tastetrail.functions.ratings import has_ids, is_valid_rating
from tastetrail.models.als import TrainingSet
from tastetrail.models.factors import DEFAULT_SEED, FactorModel
from tastetrail.operators.joins import broadcast_if_small
from tastetrail.session import checkpoint
from tastetrail.sources.tables import publish, read_published


def retrain_and_promote(
    history: DataFrame,
    new_ratings: DataFrame,
    stored_model: FactorModel,
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Retrain on ``history`` and promote if RMSE improves on ``stored_model`` for unseen pairs in ``new_ratings``.

    Both models are saved to new directories under ``<output>/models``. The ``<output>/comparison`` table that
    references them is published last, so a run that fails earlier leaves the live model unchanged.
    """
    training_set = TrainingSet(history)
    run_id = uuid.uuid4().hex
    models = {"retrained": training_set.fit(seed=seed), "stored": stored_model}
    scored_df = checkpoint(_filter_new_pairs(new_ratings.where(has_ids()), history))
    for name, model in models.items():
        model.save(f"{output}/models/{run_id}-{name}")
        scored_df = model.predict(scored_df, keep_unknown=True).withColumnRenamed(
            "prediction", name
        )

    def paired_error(prediction: Column) -> Column:
        return when(
            col("retrained").isNotNull() & col("stored").isNotNull(),
            col("rating") - prediction,
        )

    should_promote = coalesce(
        rmse(paired_error(col("retrained"))) < rmse(paired_error(col("stored"))),
        lit(False),
    )
    model_metrics = [
        struct(
            lit(name).alias("model"),
            count("*").alias("n_test"),
            count(name).alias("n_scored"),
            count(paired_error(col(name))).alias("n_compared"),
            rmse(paired_error(col(name))).alias("rmse"),
            mae(paired_error(col(name))).alias("mae"),
            rmse(paired_error(lit(training_set.mean_rating).cast("double"))).alias(
                "baseline_rmse"
            ),
            (should_promote == (name == "retrained")).alias("is_live"),
            lit(f"models/{run_id}-{name}").alias("folder"),
        )
        for name in models
    ]
    comparison_df = scored_df.agg(array(*model_metrics).alias("rows")).select(
        inline("rows")
    )
    return publish(comparison_df, f"{output}/comparison").drop("folder")


def load_live_model(spark: SparkSession, output: str) -> FactorModel:
    """Load the model marked as live by the last completed run."""
    live_row = read_published(spark, f"{output}/comparison").where("is_live").first()
    return FactorModel.load(spark, f"{output}/{live_row.folder}")


def _filter_new_pairs(new_ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Drop user-item pairs seen in training. Semi-joining first avoids shuffling ``history`` for a small batch."""
    join_keys = ["user_id", "item_id"]
    incoming_pairs_df = broadcast_if_small(
        checkpoint(new_ratings.select(join_keys).distinct())
    )
    seen_pairs_df = (
        history.where(is_valid_rating())
        .join(incoming_pairs_df, join_keys, "left_semi")
        .select(join_keys)
        .distinct()
    )
    return new_ratings.join(seen_pairs_df, join_keys, "left_anti")
