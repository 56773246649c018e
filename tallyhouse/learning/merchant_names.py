"""Parsing of descriptions into merchant, town and payment reference, without a town lookup table.

Reference numbers are matched by regex. Towns are inferred from suffix statistics: a town ends
descriptions in many categories, whereas a business type such as ``BAKERY`` occurs in only one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    least,
    left,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    transform,
    upper,
    when,
)

from tallyhouse.functions.money import count_and_total_rollup_aggs
from tallyhouse.functions.predicates import is_spend, is_uncategorized
from tallyhouse.functions.statistics import weighted_mode
from tallyhouse.functions.text import stripped
from tallyhouse.operators.grouping import aggregate_by_description
from tallyhouse.operators.joins import semi_join_filter, skew_safe_join
from tallyhouse.operators.substrings import text_key
from tallyhouse.sources.scratch import materialize

# Initial suffix length limit, in words. The limit is doubled whenever a town name reaches it.
_INITIAL_SUFFIX_WORDS = 4

# A town's last word must end at least this share of the descriptions containing it.
# This filters out memo words.
_MIN_SUFFIX_SHARE = 0.1

# A town must have merchants in at least this many categories, with none exceeding this share.
_MIN_TOWN_CATEGORIES = 3
_MAX_CATEGORY_SHARE = 0.6

# Banks truncate long descriptions. A suffix is treated as a truncated town name if it is a prefix
# of a town with at least this many times its transaction count.
_FRAGMENT_RATIO = 5
_MIN_FRAGMENT_LENGTH = 3

# Matches a store number, or a long number and all that follows, except at a description's start.
_REFERENCE_PATTERN = r" #[0-9]+|,? [0-9][0-9.,/-]{3,}(?: .*)?\z"


def split_descriptions(ledger: DataFrame) -> DataFrame:
    """Split each distinct description into ``merchant``, ``town`` and ``reference``.

    The result also includes each description's transaction count. ``reference`` holds store
    numbers, long numbers and any memo after the town. Missing parts are null. All branches of a
    chain get the same merchant, and truncated town names are expanded.
    """
    descriptions = (
        aggregate_by_description(ledger.dropna(subset="description"), "category")
        .groupBy("description")
        .agg(
            weighted_mode("category", "transaction_count").alias("category"),
            F.sum("transaction_count").alias("transaction_count"),
        )
        .withColumn(
            "tidy", regexp_replace(upper(stripped("description")), r"(?U)\s+", " ")
        )
        .withColumn("stem", regexp_replace("tidy", _REFERENCE_PATTERN, ""))
        .withColumns({"stem_key": text_key(col("stem")), "words": split("stem", " ")})
    )
    descriptions = materialize(descriptions.drop("stem"))
    by_stem = descriptions.groupBy("stem_key", "words", "category")
    stems = materialize(by_stem.agg(F.sum("transaction_count").alias("rows")))
    town_spans = _locate_towns(stems, _map_spellings_to_towns(*_learn_towns(stems)))
    with_towns = skew_safe_join(descriptions, town_spans, ["stem_key"], "left")

    town_start = coalesce("place.start", array_size("words"))
    memo = F.slice("words", town_start + col("place.size") + 1, array_size("words"))
    reference_numbers = transform(
        regexp_extract_all("tidy", lit(_REFERENCE_PATTERN), 0),
        lambda part: btrim(part, lit(", ")),
    )
    return with_towns.select(
        "description",
        _extract_phrase(lit(0), town_start).alias("merchant"),
        "place.town",
        nullif(concat_ws(" ", reference_numbers, memo), lit("")).alias("reference"),
        "transaction_count",
    )


def aggregate_chain_spend(ledger: DataFrame) -> DataFrame:
    """Aggregate spending by merchant across branches, with distinct town and household counts."""
    merchant_lookup = split_descriptions(ledger).select(
        "description", "merchant", "town"
    )
    spend = aggregate_by_description(ledger.filter(is_spend()), "household_id")
    return (
        skew_safe_join(spend, merchant_lookup, ["description"], "left")
        .groupBy("merchant")
        .agg(
            count_distinct("town").alias("town_count"),
            count_distinct("household_id").alias("household_count"),
            *count_and_total_rollup_aggs(),
        )
    )


def _extract_phrase(start: Column, size: Column) -> Column:
    return array_join(F.slice("words", start + 1, size), " ")


def _learn_towns(stems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return suffix statistics for ``stems`` and the suffixes identified as towns."""
    words_after_first = array_distinct(F.slice("words", 2, F.size("words")))
    words = stems.select(explode(words_after_first).alias("head"))
    word_counts = materialize(words.groupBy("head").count())
    reach = _INITIAL_SUFFIX_WORDS
    while True:
        suffixes = materialize(_compute_suffix_stats(stems, reach))
        candidates = materialize(_select_town_candidates(suffixes, word_counts))
        towns = materialize(
            candidates.join(_find_memos(stems, candidates), "ending", "anti")
        )
        if towns.filter(col("size") == reach).isEmpty():
            return suffixes, towns
        reach *= 2


def _compute_suffix_stats(stems: DataFrame, reach: int) -> DataFrame:
    """Compute statistics for each suffix of up to ``reach`` words.

    ``uses`` counts stems, ``rows`` counts transactions, and ``mixed`` flags suffixes that meet the
    category diversity thresholds for a town.
    """
    size, word_count = col("size"), F.size("words")
    categorized_uses = when(~is_uncategorized(), col("uses"))
    spans_categories = (count(categorized_uses) >= _MIN_TOWN_CATEGORIES) & (
        F.max(categorized_uses) <= F.sum(categorized_uses) * _MAX_CATEGORY_SHARE
    )
    return (
        stems.withColumn(
            "size", explode(sequence(lit(1), least(lit(reach), word_count)))
        )
        .filter(size < word_count)
        .groupBy(
            _extract_phrase(word_count - size, size).alias("ending"), "size", "category"
        )
        .agg(count("*").alias("uses"), F.sum("rows").alias("rows"))
        .groupBy("ending", "size")
        .agg(
            F.sum("uses").alias("uses"),
            F.sum("rows").alias("rows"),
            spans_categories.alias("mixed"),
        )
        .withColumn("head", substring_index("ending", " ", 1))
        .withColumn("rest", substr("ending", F.length("head") + 2))
    )


def _select_town_candidates(suffixes: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Select the mixed-category suffixes whose words form a collocation.

    A multi-word suffix qualifies if it accounts for most occurrences of its first word or of its
    remaining words. This accepts ``UPPER ASHBY`` and ``ELM VALE``, but rejects ``CO ASHBY`` and any
    suffix ending in it. ``word_counts`` has the ``count`` of stems containing each word (``head``).
    """
    remainders = suffixes.select(
        col("ending").alias("rest"), col("uses").alias("rest_uses")
    )
    candidates = skew_safe_join(suffixes.filter("mixed"), word_counts, ["head"])
    candidates = skew_safe_join(candidates, remainders, ["rest"], "left")
    suffix_count = col("uses")
    head_count = col("count")
    is_valid = when(
        col("size") == 1, suffix_count >= head_count * _MIN_SUFFIX_SHARE
    ).otherwise(suffix_count * 2 > least(head_count, "rest_uses"))
    flagged = materialize(
        candidates.select("ending", "size", "rows", is_valid.alias("holds"))
    )
    invalid_tails = flagged.filter(~col("holds")).select(col("ending").alias("tail"))
    tails = flagged.withColumn("words", explode(sequence(lit(1), "size"))).select(
        "ending", expr("substring_index(ending, ' ', -words)").alias("tail")
    )
    rejected = skew_safe_join(tails, invalid_tails, ["tail"], "semi").select("ending")
    return flagged.join(rejected, "ending", "anti")


def _find_memos(stems: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find town candidates that usually follow another one, indicating a common payment memo."""
    occurrences = _find_occurrences(
        stems, candidates.select(col("ending").alias("spelling"))
    )
    first_end = F.min(col("start") + col("size")).over(Window.partitionBy("stem_key"))
    return (
        occurrences.withColumn("follows", first_end <= col("start"))
        .filter(~col("inner"))
        .groupBy(col("spelling").alias("ending"))
        .agg((count_if("follows") * 2 >= count("*")).alias("is_memo"))
        .filter("is_memo")
    )


def _find_occurrences(stems: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find each ``spelling`` after a stem's first word, with its ``start`` and ``size`` in words.

    ``inner`` flags matches that are followed by more words.
    """
    start = col("start")
    size = col("size")
    phrase_words = split("spelling", " ")
    first_words = phrases.select(
        phrase_words[0].alias("word"), F.size(phrase_words).alias("size")
    )
    words = stems.select(
        "stem_key", "words", posexplode("words").alias("start", "word")
    )
    candidates = (
        skew_safe_join(
            semi_join_filter(first_words, "word")(words),
            first_words.distinct(),
            ["word"],
        )
        .filter((start > 0) & (start + size <= F.size("words")))
        .withColumns(
            {
                "spelling": _extract_phrase(start, size),
                "inner": start + size < F.size("words"),
            }
        )
    )
    return skew_safe_join(candidates, phrases, ["spelling"])


def _map_spellings_to_towns(suffixes: DataFrame, towns: DataFrame) -> DataFrame:
    """Map each full or truncated ``spelling`` to its canonical ``town``.

    Each town is a candidate for its prefixes, and each suffix is a non-town candidate for itself.
    The highest-weighted candidate is selected, and spellings that resolve to no town are dropped.
    """
    suffix, length = col("ending"), col("length")
    exact_weight = col("rows") * _FRAGMENT_RATIO
    is_exact = length == F.length(suffix)
    town_prefixes = (
        towns.withColumn("length", explode(sequence(lit(1), F.length(suffix))))
        .filter(is_exact | (length >= _MIN_FRAGMENT_LENGTH))
        .select(
            left(suffix, length),
            when(is_exact, exact_weight).otherwise(col("rows")),
            suffix,
        )
    )
    candidates = town_prefixes.union(suffixes.select(suffix, exact_weight, lit(None)))
    return materialize(
        candidates.toDF("spelling", "weight", "town")
        .groupBy("spelling")
        .agg(F.max(struct("weight", "town"))["town"].alias("town"))
        .dropna()
    )


def _locate_towns(stems: DataFrame, spellings: DataFrame) -> DataFrame:
    """Find each stem's town span (``place``), preferring trailing, earlier, then longer matches."""
    return (
        _find_occurrences(stems, spellings)
        .filter(~col("inner") | (col("spelling") == col("town")))
        .groupBy("stem_key")
        .agg(
            F.min(struct("inner", "start", -col("size"), "size", "town")).alias("place")
        )
    )
