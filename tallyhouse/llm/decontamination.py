"""Detect and drop training documents that contain benchmark passages."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from tallyhouse.llm.frames import fingerprint, unwrap_rows, wrap_rows
from tallyhouse.llm.phrase_index import (
    WINDOW_WORDS,
    build_index,
    find_matches,
    get_indexed_documents,
)
from tallyhouse.operators.joins import broadcast_if_small, skew_safe_join
from tallyhouse.sources.scratch import materialize

CONTAMINATION_THRESHOLD = Fraction(1, 20)


def measure_contamination(
    index: DataFrame,
    benchmark_items: DataFrame,
    window: int = WINDOW_WORDS,
    slack: int | None = None,
    share: Fraction = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Measure how much of each indexed document overlaps with ``benchmark_items``.

    Returns one row per indexed row, with ``doc_id``, the text ``fingerprint``, ``n_words``,
    ``n_hit`` (the number of words covered by any match from :func:`find_matches`), the sorted
    matching ``item_ids``, and ``contaminated``: whether ``n_hit`` is positive and at least ``share``
    of ``n_words``. Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    """
    hits = (
        find_matches(index, benchmark_items, window, slack)
        .groupBy("document")
        .agg(
            _count_covered_words(sort_array(collect_set(struct("start", "end")))).alias(
                "n_hit"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    meets_threshold = n_hit * share.denominator >= col("n_words") * share.numerator
    return skew_safe_join(
        get_indexed_documents(index), hits, ["document"], "left"
    ).select(
        "document.doc_id",
        "document.fingerprint",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark_items: DataFrame, **criteria
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination`. Documents without words are kept."""
    metrics = measure_contamination(build_index(docs), benchmark_items, **criteria)
    contaminated = materialize(
        metrics.filter("contaminated").select("fingerprint").distinct()
    )
    contaminated = broadcast_if_small(contaminated, contaminated.count())
    rows = wrap_rows(docs, fingerprint=fingerprint())
    return unwrap_rows(skew_safe_join(rows, contaminated, ["fingerprint"], "left_anti"))


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one of the sorted ``spans``."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        new_words = end - greatest(acc["end"], span["start"])
        return struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("words"), zero.alias("end")), merge_span)[
        "words"
    ]
