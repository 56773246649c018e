"""Fuzzy matching of merchant names across all households.

A row's *name* is its description normalised to letters only, ignoring case, store numbers, payment
references and whitespace. Any remaining differences between variants are typos.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, struct

from tallyhouse.functions.predicates import is_uncategorized
from tallyhouse.functions.statistics import weighted_mode
from tallyhouse.functions.text import letters_of
from tallyhouse.model import INCOME
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.edit_distance import edit_distance_join
from tallyhouse.operators.frames import with_columns_no_pushdown, union_all
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.scratch import materialize

# Shorter names are too often one edit away from an unrelated merchant.
MIN_NAME_LENGTH = 8


def cluster_merchant_names(ledger: DataFrame) -> DataFrame:
    """Cluster names into connected components, linking names that are one edit apart.

    Each cluster's most frequent name is its canonical ``group_name``.
    """
    names = materialize(_count_names(ledger).filter(length("name") > 0))
    long_names = names.filter(length("name") >= MIN_NAME_LENGTH)
    edges = edit_distance_join(long_names, None, max_distance=1).select("left", "right")
    components = connected_components(edges).withColumnRenamed("node", "name")
    members = names.join(components, "name", "left").withColumn(
        "component", coalesce("component", "name")
    )
    clusters = members.groupBy("component").agg(
        weighted_mode("name", "transaction_count").alias("group_name"),
        count("*").alias("group_size"),
    )
    return skew_safe_join(members, clusters, ["component"]).drop("component")


def find_nearest_known_merchants(ledger: DataFrame, max_distance: int = 2) -> DataFrame:
    """Match each uncategorised name to the closest categorised name and its most common category.

    Ties go to the more frequent name. Names with no match within ``max_distance`` are dropped.
    """
    counts = _count_names(ledger.filter(col("category") != INCOME), "category")
    counts = materialize(counts.filter(length("name") >= MIN_NAME_LENGTH))
    unknown = counts.filter(is_uncategorized())
    known = counts.filter(~is_uncategorized())
    profiles = materialize(
        known.groupBy("name").agg(
            F.sum("transaction_count").alias("known_count"),
            weighted_mode("category", "transaction_count").alias("category"),
        )
    )

    pairs = _search_by_increasing_distance(
        unknown, profiles, max_distance
    ).withColumnRenamed("right", "name")
    sort_key = struct("distance", -col("known_count"), "name", "category")
    nearest = (
        skew_safe_join(pairs, profiles, ["name"])
        .groupBy(col("left").alias("unknown_name"))
        .agg(F.min(sort_key).alias("nearest"))
    )
    return nearest.join(
        unknown.withColumnRenamed("name", "unknown_name"), "unknown_name"
    ).select(
        "unknown_name",
        col("nearest.name").alias("known_name"),
        "nearest.distance",
        "nearest.category",
        "transaction_count",
    )


def _search_by_increasing_distance(
    unknown: DataFrame, known: DataFrame, max_distance: int
) -> DataFrame:
    """Return candidate pairs that include the closest known names for each unknown name.

    Misspellings of a popular merchant are all within two edits of each other, but within one of the
    correct name. To limit join fan-out, only unmatched names are retried at a larger distance.
    """
    matches = []
    for distance in range(min(1, max_distance), max_distance + 1):
        matches.append(materialize(edit_distance_join(unknown, known, distance)))
        matched_names = matches[-1].select(col("left").alias("name")).distinct()
        unknown = unknown.join(matched_names, "name", "anti")
    return union_all(matches)


def _count_names(ledger: DataFrame, *keys: str) -> DataFrame:
    description_counts = ledger.groupBy("description", *keys).count()
    normalised = with_columns_no_pushdown(
        description_counts, name=letters_of("description")
    )
    return normalised.groupBy("name", *keys).agg(
        F.sum("count").alias("transaction_count")
    )
