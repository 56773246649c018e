"""An exact Levenshtein similarity join that avoids comparing all pairs.

If a name is split into ``k + 1`` segments, any name within ``k`` edits contains one of them
unchanged at nearly the same position. Only names that share such a segment need to be compared
(Li, Deng, Wang and Feng, "Pass-Join", 2011).

Merchant names skew these buckets, because all branches of a chain share their first segment.
Oversized buckets are therefore split recursively: the shared segment is removed, which keeps
matching names within ``k`` edits, and the remainder is segmented again. Names are compared only
once one side of their bucket is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    floor,
    inline,
    least,
    length,
    levenshtein,
    lit,
    substr,
    when,
    xxhash64,
)

from tallyhouse.operators.frames import (
    with_columns_no_pushdown,
    nested_literal,
    union_all,
)
from tallyhouse.operators.joins import broadcast_if_small, skew_safe_join
from tallyhouse.sources.scratch import materialize

# Buckets with more names than this on both sides are split further before comparison.
MAX_CANDIDATES = 100


def edit_distance_join(
    left: DataFrame,
    right: DataFrame | None,
    max_distance: int,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Return ``left``/``right`` name pairs within ``max_distance`` edits, with their ``distance``.

    Both inputs must have a unique ``name`` column and are evaluated more than once. If ``right``
    is ``None``, this is a self-join that returns only pairs with ``left < right``.
    ``max_candidates`` affects only performance, not the result.
    """
    tagged_names = union_all(
        df.select("name", lit(is_left).alias("is_left"))
        for df, is_left in ((left, True), (left if right is None else right, False))
    )
    names = tagged_names.withColumns(
        {"rest": col("name"), "bucket": lit(0).cast("long")}
    )
    candidates = []
    while True:
        names = _explode_segments(names, max_distance)
        oversized = materialize(
            _find_oversized_buckets(names, max_distance, max_candidates)
        )
        num_oversized = oversized.count()
        oversized = broadcast_if_small(oversized, num_oversized)
        joinable = (
            skew_safe_join(names, oversized, ["bucket"], "anti")
            if num_oversized
            else names
        )
        left_df = joinable.filter("is_left").select("bucket", col("name").alias("left"))
        right_df = joinable.filter(~col("is_left")).select(
            "bucket", col("name").alias("right")
        )
        candidates.append(skew_safe_join(left_df, right_df, ["bucket"]))
        if not num_oversized:
            break
        names = materialize(
            skew_safe_join(names, oversized, ["bucket"], "semi").distinct()
        )

    pairs = union_all(candidates).drop("bucket")
    if right is None:
        pairs = pairs.filter(col("left") < col("right"))
    scored = with_columns_no_pushdown(
        pairs, distance=levenshtein("left", "right", max_distance)
    )
    return scored.filter(col("distance") >= 0).distinct()


def _segment_alignments(max_distance: int) -> Column:
    """Return a name's alignments: ``segment`` index, position ``shift`` and length ``excess``.

    ``excess`` is the name's length minus that of the candidate match. Right names are indexed by
    their own segments. Left names probe every alignment the edit distance allows: at least one
    unchanged segment has no more edits than segments before it, and likewise after it.
    """
    probes = [
        {"segment": segment, "shift": before, "excess": before + after}
        for segment in range(max_distance + 1)
        for before in range(-segment, segment + 1)
        for after in range(segment - max_distance, max_distance - segment + 1)
    ]
    indexed = [probe for probe in probes if probe["shift"] == probe["excess"] == 0]
    dtype = "array<struct<segment: int, shift: int, excess: int>>"
    return when(col("is_left"), nested_literal(probes, dtype)).otherwise(
        nested_literal(indexed, dtype)
    )


def _explode_segments(names: DataFrame, max_distance: int) -> DataFrame:
    """Emit a row per name and alignment, moving the segment from ``rest`` into the bucket hash."""
    rest, segment = col("rest"), col("segment")
    candidate_length = length(rest) - col("excess")
    start, end = (
        floor(candidate_length * boundary / (max_distance + 1)).cast("int")
        + col("shift")
        for boundary in (segment, segment + 1)
    )
    segment_text = substr(rest, start + 1, end - start)
    return (
        names.select(
            "name",
            "is_left",
            "rest",
            "bucket",
            inline(_segment_alignments(max_distance)),
        )
        .filter((candidate_length >= 0) & (start >= 0) & (end <= length(rest)))
        .select(
            "name",
            "is_left",
            concat(F.left(rest, start), substr(rest, end + 1)).alias("rest"),
            xxhash64("bucket", candidate_length, segment, segment_text).alias("bucket"),
            candidate_length.alias("partner_length"),
        )
    )


def _find_oversized_buckets(
    names: DataFrame, max_distance: int, max_candidates: int
) -> DataFrame:
    """Return the buckets to split further. Strings under ``k + 1`` characters cannot be split."""
    smaller_side = least(count_if("is_left"), count_if(~col("is_left")))
    return (
        names.filter(col("partner_length") > max_distance)
        .groupBy("bucket")
        .agg(smaller_side.alias("smaller_side"))
        .filter(col("smaller_side") > max_candidates)
        .select("bucket")
    )
