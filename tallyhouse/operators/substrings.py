"""Multi-pattern literal substring matching.

Testing every pattern against every text is O(patterns * texts). Both strategies here scan each
text once, regardless of the number of patterns:

* :func:`build_pattern_matcher` sends a small pattern list to each task and needs no shuffle.
* :func:`join_patterns` uses a join, for pattern lists that are large or grow with the data.

Both take patterns as rows whose ``needle`` column holds the non-empty substring to search for.
"""

from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    left,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.operators.joins import skew_safe_join

# Up to this many patterns, testing each one is cheaper than exploding a text into substrings.
SHORT_LIST = 64


def build_pattern_matcher(
    patterns: Sequence[Row], payload_schema: StructType, *, first_only: bool
) -> Callable[[Column], Column]:
    """Build a UDF that returns the ``payload_schema`` fields of the patterns found in a text.

    The UDF returns an array in the order of ``patterns``. With ``first_only``, it returns only the
    first element, or null if nothing matches. Each task builds one Aho-Corasick automaton and
    scans each distinct text in an Arrow batch once.
    """
    indices_by_needle: dict[str, list[int]] = {}
    for index, pattern in enumerate(patterns):
        indices_by_needle.setdefault(pattern.needle, []).append(index)
    payloads = pa.array(
        [pattern.asDict() for pattern in patterns], to_arrow_type(payload_schema)
    )

    # The UDF references nothing in this package, so executors do not need the package installed.
    @arrow_udf(payload_schema if first_only else ArrayType(payload_schema))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for needle, indices in indices_by_needle.items():
            automaton.add_word(needle, indices[:1] if first_only else indices)
        automaton.make_automaton()

        def find_pattern_indices(text: str | None) -> set[int]:
            hits = automaton.iter(text) if text and indices_by_needle else ()
            return {index for _, indices in hits for index in indices}

        for batch in batches:
            encoded = batch.dictionary_encode(null_encoding="encode")
            matches = map(find_pattern_indices, encoded.dictionary.to_pylist())
            if first_only:
                first_indices = pa.array(
                    [min(indices, default=None) for indices in matches], pa.int32()
                )
                yield payloads.take(first_indices.take(encoded.indices))
            else:
                index_lists = pa.array(map(sorted, matches), pa.list_(pa.int32())).take(
                    encoded.indices
                )
                yield pa.ListArray.from_arrays(
                    index_lists.offsets, payloads.take(index_lists.values)
                )

    return scan


def text_key(text: Column) -> Column:
    """Return a join key for ``text``: the text itself if under 64 characters, else its SHA-256."""
    return when(F.length(text) < 64, text).otherwise(sha2(text, 256))


def join_patterns(
    texts: DataFrame, patterns: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Pair each row of ``patterns`` with the :func:`text_key` of every ``text`` that contains it.

    ``by`` restricts matching to rows in the same group, such as a household. A pair may be
    returned once per occurrence of the pattern. ``patterns`` is evaluated several times.
    """
    if not by:
        return _join_on_substrings(texts, patterns, by)
    large_groups = (
        patterns.groupBy(*by).count().where(col("count") > SHORT_LIST).select(*by)
    )
    large_group_matches = _join_on_substrings(
        skew_safe_join(texts, large_groups, by),
        skew_safe_join(patterns, large_groups, by),
        by,
    )
    small_group_matches = (
        skew_safe_join(texts, skew_safe_join(patterns, large_groups, by, "anti"), by)
        .where(col("text").contains(col("needle")))
        .select(text_key(col("text")).alias("text_key"), *patterns.columns)
    )
    return small_group_matches.unionByName(large_group_matches)


def _join_on_substrings(
    texts: DataFrame, patterns: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Explode texts into candidate substrings and equi-join them to the patterns.

    For each position in a text, the first join finds the lengths of the patterns whose prefix
    matches there. The second looks up the substrings of those lengths. Neither join pairs a text
    with a pattern it does not contain, so many patterns sharing a prefix cost no more than a few.
    """
    length = F.length("needle")
    min_len, max_len = (
        size or 1 for size in patterns.agg(F.min(length), F.max(length)).first()
    )
    prefixes = patterns.groupBy(
        *by, substring("needle", 1, min_len).alias("beginning")
    ).agg(collect_set(length).alias("lengths"))
    lookahead_regex = lit(f"(?s)(?=(.{{{min_len},{max_len}}})).")
    lookaheads = (
        texts.withColumn("text_key", text_key(col("text")))
        .withColumn("ahead", explode(regexp_extract_all("text", lookahead_regex)))
        .withColumn("beginning", substring("ahead", 1, min_len))
    )
    candidates = (
        skew_safe_join(lookaheads, prefixes, [*by, "beginning"])
        .withColumn("length", explode("lengths"))
        .select(*by, "text_key", left("ahead", "length").alias("needle"))
    )
    return skew_safe_join(candidates, patterns, [*by, "needle"]).select(
        "text_key", *patterns.columns
    )
