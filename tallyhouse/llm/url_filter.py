"""URL allowlist and blocklist filtering that scales to any number of rules.

Each rule is a regular expression plus the complete tokens (runs of ASCII letters and digits) that
a matching URL must contain. Rules are indexed by the token that occurs in the fewest URLs. Each
URL is joined to this inverted index on its tokens, and only the candidate rules are evaluated.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from tallyhouse.llm.frames import unwrap_rows, wrap_rows
from tallyhouse.operators.frames import with_columns_no_pushdown
from tallyhouse.operators.joins import (
    semi_join_filter,
    broadcast_if_small,
    skew_safe_join,
)
from tallyhouse.sources.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# A pattern token next to a wildcard or an unanchored end may be partial, so it is excluded.
_WHOLE_TOKEN_PATTERN = r"(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"
# Added to every URL, so that rules with no other tokens are evaluated against all URLs.
_MATCH_ALL_TOKEN = ""


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build site rules from the ``host``, ``path`` and ``verdict`` columns.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A null
    path is treated as empty. Rows that lack a host or verdict, or can never match, are dropped.
    """
    valid_sites = sites.select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter(col("host").rlike(r"^[^/?#]+\z") & col("path").rlike(r"^(/[^?#]*)?\z"))
    host, path = col("host"), col("path")
    regex = format_string(
        r"^(?:[^/?]*\.)?%s(?![^/?])%s", _escape_regex(host), _escape_regex(path)
    )
    literal_part = concat(lit("."), host, when(path == "", "/").otherwise(path))
    return _build_rules(
        valid_sites, True, concat(host, path), lit(False), regex, literal_part
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build pattern rules from the ``pattern``, ``host_only`` and ``verdict`` columns.

    A pattern matches anywhere in the host, or in the combined host, path and query, ignoring ASCII
    case. ``*`` matches any text; ``^`` matches the start, the end or any character other than an
    ASCII letter or digit. Rows that lack a pattern or verdict are dropped.
    """
    pattern = col("pattern")
    with_wildcards = replace(_escape_regex(pattern), lit(r"\*"), lit(".*"))
    with_boundaries = replace(with_wildcards, lit(r"\^"), lit(r"(?:[^a-z0-9]|\A|\z)"))
    host_only = coalesce("host_only", lit(False))
    regex = concat(lit("(?is)"), with_boundaries)
    return _build_rules(
        patterns.filter(pattern != ""), False, pattern, host_only, regex, pattern
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path`` and ``verdict`` columns to ``pages`` based on their ``url``.

    ``rules`` is any union of :func:`build_site_rules` and :func:`build_pattern_rules` outputs.
    The deciding rule is reported in ``rule`` (for site rules) or ``pattern``. If no rule matches,
    both are null and the verdict is ``default``. Site rules take precedence over patterns, then
    longer rules over shorter ones, then ``block`` over ``allow``.

    All rows are preserved, including duplicates. A URL that is null or has no ``://`` gets an
    empty host and path. The host includes any user name and port.
    """
    urls = _with_url_parts(pages.select("url"))
    tokens = urls.withColumn(
        "token", explode(_extract_tokens(col("address"), "[a-z0-9]+"))
    )
    index = materialize(_index_by_rarest_token(rules, tokens))
    candidates = tokens.join(broadcast_if_small(index, index.count()), "token")
    match_target = when(col("host_only"), col("host")).otherwise(col("address"))
    priority = struct("is_site", length("name"), "verdict", "name")
    best_matches = (
        candidates.filter(regexp_like(match_target, "expression"))
        .groupBy("url")
        .agg(F.max(priority).alias("winner"))
    )
    joined = skew_safe_join(
        wrap_rows(pages, url=col("url")), best_matches, ["url"], "left"
    )
    return unwrap_rows(
        _with_url_parts(joined),
        host=col("host"),
        path=col("path"),
        rule=when(col("winner.is_site"), col("winner.name")),
        verdict=coalesce("winner.verdict", lit(default)),
        pattern=when(~col("winner.is_site"), col("winner.name")),
    )


def _build_rules(
    df: DataFrame,
    is_site: bool,
    name: Column,
    host_only: Column,
    regex: Column,
    literal_part: Column,
) -> DataFrame:
    return df.filter(col("verdict").isNotNull()).select(
        lit(is_site).alias("is_site"),
        name.alias("name"),
        "verdict",
        host_only.alias("host_only"),
        regex.alias("expression"),
        _extract_tokens(literal_part, _WHOLE_TOKEN_PATTERN).alias("tokens"),
    )


def _index_by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Deduplicate the rules and key each by its ``token`` that occurs in the fewest URLs."""
    rule_tokens = rules.withColumn("token", explode("tokens"))
    frequencies = (
        semi_join_filter(rule_tokens, "token")(url_tokens).groupBy("token").count()
    )
    with_counts = skew_safe_join(rule_tokens, frequencies, ["token"], "left")
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    rule_columns = rules.drop("tokens").columns
    return with_counts.groupBy(*rule_columns).agg(
        min_by("token", sort_key).alias("token")
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Add the ``host``, ``path`` and ``query`` of ``url``, and their concatenation ``address``."""
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parsed = with_columns_no_pushdown(
        df, host=_lower_ascii(host), path=path, query=query
    )
    return parsed.withColumn("address", concat("host", "path", "query"))


def _extract_tokens(text: Column, token_pattern: str) -> Column:
    tokens = regexp_extract_all(_lower_ascii(text), lit(token_pattern), 0)
    return array_union(tokens, array(lit(_MATCH_ALL_TOKEN)))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
