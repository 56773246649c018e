from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit, md5, substring, translate, xxhash64

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.edit_distance import edit_distance_join
from tallyhouse.operators.frames import collect_if_small
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.numbering import number_rows
from tests import brute_force
from tests.inputs import values


def make_names_df(spark, names):
    return spark.createDataFrame(zip(sorted(names)), "name string")


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    )
    df = spark.range(1000).select(
        xxhash64("id").alias("value"), lit("hot").alias("day")
    )
    numbered = number_rows(df, ["day", "value"], start=11)
    assert numbered.rdd.getNumPartitions() == 7
    expected = list(enumerate(sorted(values(df, "value")), start=11))
    assert sorted(values(numbered, "id", "value")) == expected


def test_collect_if_small_returns_none_above_row_limit(spark):
    assert len(collect_if_small(spark.range(3), 3)) == 3
    assert collect_if_small(spark.range(4), 3) is None


def test_skew_safe_join_matches_null_keys(spark):
    df = spark.createDataFrame([(None,), ("a",), ("",)], "key string")
    lookup = spark.createDataFrame([(None, 1), ("a", 2)], "key string, value int")
    joined = skew_safe_join(df, lookup, ["key"], "left")
    assert dict(values(joined)) == {None: 1, "a": 2, "": None}


@pytest.mark.parametrize(("distance", "max_partners"), list(product([1, 2], [2, 1000])))
def test_edit_distance_join_is_exact_regardless_of_bucket_splitting(
    spark, distance, max_partners
):
    rng = Random(distance)
    alphabet = "AB\N{DESERET CAPITAL LETTER LONG I}"
    left_names, right_names = (
        {
            "".join(rng.choices(alphabet, [5, 3, 1], k=rng.randrange(11)))
            for _ in range(200)
        }
        for _ in range(2)
    )
    actual = edit_distance_join(
        make_names_df(spark, left_names),
        make_names_df(spark, right_names),
        distance,
        max_partners,
    )
    assert sorted(values(actual)) == sorted(
        brute_force.find_pairs_within_distance(left_names, right_names, distance)
    )


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark):
    """Comparing these 60,000 names pairwise would take 3.6 billion edit distance computations."""
    suffix = translate(substring(md5(col("id").cast("string")), 1, 12), "0123", "GHIJ")
    names = spark.range(60_000).select(
        concat(lit("PAYMENTTOLANDLORD"), suffix).alias("name")
    )
    assert edit_distance_join(names, names, 1).count() == 60_000


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(300, 600), 300)),
        *((999, leaf) for leaf in range(600, 700)),
        *((rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(150)),
        (1000, 1000),
    ]
    components = brute_force.find_connected_components(range(1001), edges)
    actual = connected_components(spark.createDataFrame(edges, "one long, other long"))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert sorted(values(actual)) == expected
