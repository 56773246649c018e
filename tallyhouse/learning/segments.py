"""Segment households by their spending share per category, using k-means.

MLlib's k-means initialisation depends on input partitioning, and it can return fewer clusters than
requested. Here initialisation depends only on the data, sums use decimals, and empty clusters are
reseeded. Categories are user-defined, so their cardinality is unbounded: spending shares and
centroids are both long-format DataFrames with one row per category, never collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    lit,
    ln,
    map_from_entries,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.errors import TallyhouseError
from tallyhouse.functions.money import total
from tallyhouse.functions.predicates import is_spend
from tallyhouse.model import HOUSEHOLD_KEY
from tallyhouse.operators.frames import nested_literal
from tallyhouse.operators.joins import broadcast_if_small, skew_safe_join
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.scratch import materialize

# K-means has converged when at most this fraction of households is closer to another centroid.
_CONVERGENCE_TOLERANCE = 0.015
_MAX_ITERATIONS = 1000


def segment_households(
    ledger: DataFrame, outputs: Outputs, num_segments: int = 5
) -> DataFrame:
    """Return the ``segment`` and ``distance`` to its centroid for each household with spending.

    Segments are numbered from 1, ordered by minimum household id. There are fewer than
    ``num_segments`` only if there are fewer distinct share vectors. Each segment's size and mean
    share per category are saved to the ``segments`` output.
    """
    assignments, centroids = _run_kmeans(
        materialize(_compute_spending_shares(ledger)), num_segments
    )
    min_ids = dict(assignments.groupBy("segment").agg(F.min("household_id")).collect())
    ranks = {
        segment: rank
        for rank, segment in enumerate(sorted(min_ids, key=min_ids.get), 1)
    }
    segment_id = nested_literal(
        [ranks.get(n) for n in range(num_segments)], "array<int>"
    )[col("segment")]
    outputs.save("segments", centroids.withColumn("segment", segment_id))
    distance = sqrt(col("gaps")[col("segment")]).alias("distance")
    return assignments.select(
        "household_id", "total_spend", segment_id.alias("segment"), distance
    )


def _compute_spending_shares(ledger: DataFrame) -> DataFrame:
    """Compute each household's ``total_spend`` and the ``share`` of each category it spends on."""

    def to_cents(col_name: str) -> Column:
        """Convert to whole cents, so that equal ratios divide to exactly the same double."""
        return (col(col_name) * 100).cast("double")

    by_category = ledger.filter(is_spend()).groupBy("household_id", "category")
    by_category = by_category.agg(total(F.abs("amount")).alias("spend"))
    totals = by_category.groupBy("household_id").agg(
        total("spend").alias("total_spend")
    )
    share = (to_cents("spend") / to_cents("total_spend")).alias("share")
    with_totals = skew_safe_join(
        by_category, totals.filter("total_spend > 0"), HOUSEHOLD_KEY
    )
    return with_totals.select("household_id", "total_spend", "category", share)


def _run_kmeans(shares: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Iterate to convergence; return households with ``segment`` and ``gaps``, and the centroids."""
    unassigned = shares.withColumn("segment", lit(0))
    centroids, sizes = shares.limit(0).select(*_centroid_columns(0)), {}
    distances = _compute_centroid_distances(unassigned, centroids, k)
    for _ in range(_MAX_ITERATIONS):
        for empty_segment in sorted(set(range(k)) - set(sizes)):
            if (seed_id := _sample_seed_household(distances, empty_segment)) is None:
                break
            centroid = shares.filter(col("household_id") == seed_id).select(
                *_centroid_columns(empty_segment)
            )
            centroids = centroids.unionByName(centroid)
            distances = _compute_centroid_distances(unassigned, centroids, k)

        assignments = distances.select("household_id", col("nearest").alias("segment"))
        sizes = dict(assignments.groupBy("segment").count().collect())
        assigned = skew_safe_join(
            shares, broadcast_if_small(assignments, sum(sizes.values())), HOUSEHOLD_KEY
        )
        centroids = _compute_centroids(
            assigned, [sizes.get(segment) for segment in range(k)]
        )
        distances = _compute_centroid_distances(assigned, centroids, k)
        is_misassigned = col("gap") < col("gaps")[col("segment")]
        num_misassigned, max_sq_distance = distances.agg(
            count_if(is_misassigned), F.max("gap")
        ).first()
        is_fully_seeded = len(sizes) == k or not max_sq_distance
        if (
            is_fully_seeded
            and num_misassigned <= sum(sizes.values()) * _CONVERGENCE_TOLERANCE
        ):
            return distances, centroids
    raise TallyhouseError(
        f"segments were still changing after {_MAX_ITERATIONS} passes"
    )


def _sample_seed_household(distances: DataFrame, segment: int) -> int | None:
    """Sample a seed household, weighted by squared distance to its nearest centroid (k-means++)."""
    uniform = (pmod(xxhash64("household_id", lit(segment)), 2**32) + 0.5) / 2**32
    candidates = distances.filter("gap > 0").orderBy(
        -ln(uniform) / col("gap"), "household_id"
    )
    sampled = candidates.first()
    return sampled and sampled.household_id


def _centroid_columns(segment: int) -> list[Column]:
    return [
        lit(segment).alias("segment"),
        lit(1).cast("long").alias("household_count"),
        col("category"),
        col("share").alias("mean_share"),
    ]


def _compute_centroids(shares: DataFrame, sizes: list[int | None]) -> DataFrame:
    """Compute ``mean_share`` per segment and category, exactly if all members' shares are equal."""
    size = col("household_count")
    share = col("share")
    all_equal = (count("*") == size) & (F.min(share) == F.max(share))
    mean = F.sum(share.cast("decimal(28, 20)")).cast("double") / size
    return materialize(
        shares.withColumn(
            "household_count", nested_literal(sizes, "array<bigint>")[col("segment")]
        )
        .groupBy("segment", "household_count", "category")
        .agg(when(all_equal, F.min(share)).otherwise(mean).alias("mean_share"))
    )


def _compute_centroid_distances(
    shares: DataFrame, centroids: DataFrame, k: int
) -> DataFrame:
    """Compute each household's squared distances to all centroids (``gaps``).

    ``nearest`` is the closest centroid and ``gap`` the squared distance to it. Each distance is the
    centroid's squared norm plus a correction over the household's own categories. The terms are
    decimals, so they cancel exactly and their sum is independent of row order.
    """

    def square(value: Column) -> Column:
        return (value * value).cast("decimal(36, 34)")

    def squared_distance(segment: int) -> Column:
        if segment not in sq_norms:
            return lit(math.inf)
        mean = zeroifnull(col("means")[segment])
        correction = F.sum(square(col("share") - mean) - square(mean))
        return (correction + lit(sq_norms[segment])).cast("double")

    centroid_stats = centroids.groupBy("segment").agg(
        F.sum(square(col("mean_share"))), count("*")
    )
    sq_norms, num_rows = {}, 0
    for segment, sq_norm, num_categories in centroid_stats.collect():
        sq_norms[segment], num_rows = sq_norm, num_rows + num_categories
    by_segment = map_from_entries(collect_list(struct("segment", "mean_share")))
    category_means = centroids.groupBy("category").agg(by_segment.alias("means"))
    nearest = array_position("gaps", array_min("gaps")).cast("int") - 1
    return materialize(
        skew_safe_join(
            shares, broadcast_if_small(category_means, num_rows), ["category"], "left"
        )
        .groupBy("household_id", "total_spend", "segment")
        .agg(array(*map(squared_distance, range(k))).alias("gaps"))
        .withColumns({"gap": array_min("gaps"), "nearest": nearest})
    )
