"""A feature-voting classifier whose model is stored as a DataFrame.

A feature's vote for a label is the square of that label's share of the feature's training examples.
One discriminative feature, such as a merchant name, thus outweighs several common ones, such as a
town name.

The vocabulary grows with the data, so the model is neither hashed to a fixed width nor collected to
the driver: fitting is an aggregation and scoring is a join. Votes are decimals, which makes their
sums independent of row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    lit,
)

from tallyhouse.functions.statistics import weighted_mode
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.scratch import materialize

# A feature has at most 1,000 votes at or above this threshold, regardless of the number of labels.
_WEAK_VOTE_THRESHOLD = 1e-6


def fit(examples: DataFrame) -> DataFrame:
    """Compute the ``vote`` for each observed (``feature``, ``label``) pair.

    ``examples`` must have a ``features`` array, a ``label`` and an integer ``weight``. Each
    feature's total weight is smoothed by adding 1, so a single example never gives full confidence.
    """
    label_weights = materialize(
        examples.withColumn("feature", explode("features"))
        .groupBy("feature", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    feature_totals = label_weights.groupBy("feature").agg(
        F.sum("weight").alias("all_weight")
    )
    share = col("weight") / (col("all_weight") + 1)
    vote = (share * share).cast("decimal(28, 27)").alias("vote")
    return skew_safe_join(label_weights, feature_totals, ["feature"]).select(
        "feature", "label", vote
    )


def count_votes(samples: DataFrame, model: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum the ``votes`` per ``label`` over the ``features`` of each sample, identified by ``key``.

    If ``samples`` has a ``label`` column, each sample is scored for that label only.
    """
    label_cols = [name for name in samples.columns if name == "label"]
    exploded = samples.select(*key, *label_cols, explode("features").alias("feature"))
    votes = skew_safe_join(exploded, model, ["feature", *label_cols])
    return votes.groupBy(*key, "label").agg(F.sum("vote").cast("double").alias("votes"))


def predict_labels(
    samples: DataFrame, model: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each sample's top-scoring ``label`` and its ``share`` of the total votes.

    A common feature has a weak vote for every label, so scoring all labels for all samples would
    amount to a cross join. Candidates are pruned with a lower bound instead: the top label's total
    is at least the sample's largest single vote, so some feature must contribute at least that vote
    divided by the number of features. Only labels with such a vote are scored.
    """
    feature_stats = model.groupBy("feature").agg(
        F.max("vote").alias("top"), F.sum("vote").alias("all")
    )
    exploded = samples.select(*key, explode("features").alias("feature"))
    with_bounds = materialize(
        skew_safe_join(exploded, feature_stats, ["feature"])
        .groupBy(*key)
        .agg(
            collect_list("feature").alias("features"),
            (F.max("top").cast("double") / (count("*") + 1)).alias("needed"),
            F.sum("all").cast("double").alias("all_votes"),
        )
    )
    tiers = array_distinct(array(lit(False), col("needed") < _WEAK_VOTE_THRESHOLD))
    probes = with_bounds.select(*key, "needed", explode("features").alias("feature"))
    probes = probes.withColumn("faint", explode(tiers))
    tiered_model = model.withColumn("faint", col("vote") < _WEAK_VOTE_THRESHOLD)
    votes = skew_safe_join(probes, tiered_model, ["feature", "faint"])
    candidates = votes.filter("vote >= needed").select(*key, "label").distinct()
    return (
        count_votes(
            skew_safe_join(candidates, with_bounds, key), model, [*key, "all_votes"]
        )
        .groupBy(*key)
        .agg(
            weighted_mode("label", "votes").alias("label"),
            (F.max("votes") / F.max("all_votes")).alias("share"),
        )
    )
