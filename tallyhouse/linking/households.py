"""Find circles: connected components of households that pay into each other's accounts.

When a circle's ledgers are consolidated, payments within it are transfers, not spending.

An account number creates an edge from each of its payers to each of its holders. That is normally
a few edges, but a placeholder such as ten zeros can have millions of households on both sides.
These hot keys (flagged ``crowded``) are counted rather than expanded into edges. A household's
largest hot key contributes its full counterparty count. Each subsequent key adds only households
not covered by the larger ones, computed once for all households that share the same largest keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.model import HOUSEHOLD_KEY
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.grouping import top_n
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.scratch import materialize

# An account number is a hot key if its payer and holder counts both exceed this threshold.
MAX_PARTNERS = 16
# Maximum hot keys counted per household, largest first. The rest are expanded into edges.
MAX_COUNTED_NUMBERS = 8

_ROLE_KEYS = ("number", "pays")
_ACCOUNT_NUMBER_PATTERN = r"(?<![0-9])[0-9]{10}(?![0-9])"


def find_household_circles(
    ledger: DataFrame, accounts: DataFrame, max_partners: int = MAX_PARTNERS
) -> DataFrame:
    """Return each household's circle id (minimum member id), circle size and neighbour count.

    ``max_partners`` affects only performance, not the result.
    """
    roles = materialize(_extract_account_roles(ledger, accounts, max_partners))
    regular_roles = roles.filter(~col("crowded"))
    hot_roles = roles.filter("crowded")
    regular_edges = materialize(_build_edges(regular_roles, regular_roles))
    if hot_roles.isEmpty():
        edges = regular_edges
        neighbours = regular_edges.withColumn("households", lit(1))
    else:
        edges = regular_edges.union(hot_roles.select("household_id", "first_household"))
        neighbours = _count_neighbours_with_skew(regular_edges, hot_roles)

    members = connected_components(edges).toDF("household_id", "circle_id")
    sizes = members.groupBy("circle_id").agg(count("*").alias("circle_size"))
    partial_results = [
        ledger.select("household_id"),
        accounts.select("household_id"),
        skew_safe_join(members, sizes, ["circle_id"]),
        neighbours,
    ]
    return (
        union_all(partial_results)
        .groupBy("household_id")
        .agg(
            coalesce(F.min("circle_id"), "household_id").alias("circle_id"),
            coalesce(F.min("circle_size"), lit(1)).alias("circle_size"),
            zeroifnull(F.sum("households")).alias("neighbour_count"),
        )
    )


def _extract_account_roles(
    ledger: DataFrame, accounts: DataFrame, max_partners: int
) -> DataFrame:
    """Return the payers and holders of each account ``number``, flagging hot keys as ``crowded``."""
    account_number = explode(
        regexp_extract_all("description", lit(_ACCOUNT_NUMBER_PATTERN), 0)
    )
    payers = ledger.filter(col("amount") < 0).select(
        "household_id", account_number, lit(True)
    )
    holders = accounts.select("household_id", "account_number", lit(False)).dropna()
    roles = payers.union(holders).toDF("household_id", "number", "pays").distinct()
    min_role_count = least(count_if("pays"), count_if(~col("pays")))
    account_stats = roles.groupBy("number").agg(
        (min_role_count > max_partners).alias("crowded"),
        F.min("household_id").alias("first_household"),
        count_if("pays").alias("payers"),
        count_if(~col("pays")).alias("holders"),
    )
    return skew_safe_join(roles, account_stats, ["number"])


def _build_edges(roles: DataFrame, partners: DataFrame) -> DataFrame:
    """Link households in ``roles`` to their counterparties in ``partners``, without self-loops."""
    counterparties = partners.select("number", ~col("pays"), "household_id").toDF(
        *_ROLE_KEYS, "other"
    )
    pairs = skew_safe_join(roles, counterparties, _ROLE_KEYS).select(
        "household_id", "other"
    )
    return pairs.filter(col("household_id") != col("other")).distinct()


def _count_neighbours_with_skew(
    regular_edges: DataFrame, hot_roles: DataFrame
) -> DataFrame:
    """Return partial counts (``households``) that sum to each household's distinct neighbours.

    ``sides`` holds the counterparty roles of a household's largest hot keys, largest first.
    """
    partner_count = when(col("pays"), col("holders")).otherwise(col("payers"))
    top_roles = top_n(
        hot_roles,
        HOUSEHOLD_KEY,
        [-partner_count, *_ROLE_KEYS],
        MAX_COUNTED_NUMBERS,
        "place",
    )
    side = struct("number", (~col("pays")).alias("pays")).alias("side")
    sorted_sides = sort_array(collect_list(struct("place", side)))["side"]
    household_sides = materialize(
        top_roles.groupBy("household_id").agg(sorted_sides.alias("sides"))
    )

    prefixes = household_sides.select(
        "*", posexplode("sides").alias("place", "side")
    ).select("household_id", F.slice("sides", 1, col("place")).alias("sides"), "side.*")
    prefix_keys = ["sides", *_ROLE_KEYS]
    on_side = hot_roles.select(*_ROLE_KEYS, col("household_id").alias("other"))
    candidates = skew_safe_join(
        prefixes.select(*prefix_keys).distinct(), on_side, _ROLE_KEYS
    )
    hot_counts = skew_safe_join(
        prefixes, _count_outside_sides(candidates, on_side, prefix_keys), prefix_keys
    )

    join_keys = [*HOUSEHOLD_KEY, *_ROLE_KEYS]
    remaining_roles = skew_safe_join(
        hot_roles, top_roles.select(*join_keys), join_keys, "anti"
    )
    # A household may be its own counterparty. Add a self-loop so it counts once, then subtract 1.
    self_loops = household_sides.select(
        "household_id", col("household_id").alias("other")
    )
    edges = union_all(
        [regular_edges, _build_edges(remaining_roles, hot_roles), self_loops]
    )
    edges = skew_safe_join(edges, household_sides, HOUSEHOLD_KEY, "left")
    partial_counts = [
        hot_counts,
        _count_outside_sides(edges, on_side, HOUSEHOLD_KEY),
        self_loops.withColumn("households", lit(-1)),
    ]
    return union_all(partial_counts).select("household_id", "households")


def _count_outside_sides(
    pairs: DataFrame, on_side: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count the distinct ``other`` households per group that have none of the roles in ``sides``."""
    side_members = on_side.select(
        struct(*_ROLE_KEYS).alias("side"), "other", lit(True).alias("found")
    )
    exploded = pairs.withColumn("side", explode_outer("sides"))
    return (
        skew_safe_join(exploded, side_members, ["side", "other"], "left")
        .groupBy(*by, "other")
        .agg(count("found").alias("found"))
        .groupBy(*by)
        .agg(count_if(col("found") == 0).alias("households"))
    )
