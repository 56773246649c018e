"""All hosts and rules in these tests are synthetic."""

import random
import re

from tallyhouse.llm import url_filter
from tallyhouse.llm.url_filter import (
    apply_url_rules,
    build_pattern_rules,
    build_site_rules,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_df,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

SITE_RULE_SCHEMA = "host string, path string, verdict string"
PATTERN_RULE_SCHEMA = "pattern string, host_only boolean, verdict string"


def match_url_by_brute_force(url, sites, patterns):
    url_match = re.search(r"://([^/?#]*)([^?#]*)([^#]*)", url or "")
    host, path, query = url_match.groups() if url_match else ("", "", "")
    host = host.encode().lower().decode()
    matching_rules = [
        (True, len(site + prefix), verdict, site + prefix)
        for site, prefix, verdict in sites
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    wildcard_regexes = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
    for pattern, host_only, verdict in patterns:
        regex = "".join(wildcard_regexes.get(c, re.escape(c)) for c in pattern)
        if re.search(
            regex, host if host_only else host + path + query, re.I | re.S | re.A
        ):
            matching_rules.append((False, len(pattern), verdict, pattern))
    is_site, _, verdict, name = max(matching_rules, default=(False, 0, "allow", None))
    return (
        url,
        host,
        path,
        name if is_site else None,
        verdict,
        None if is_site else name,
    )


def test_indexed_matching_agrees_with_brute_force(spark):
    rng = random.Random(0)

    def random_string(parts, max_parts, separator=""):
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    labels = ["a", "ab", "b-a", "com", "é"]
    verdicts = ["allow", "block"]
    path_parts = ["/", "/en", "/EN", "x", ".php", "+(", "\\", "$"]
    sites = [
        (
            random_string(labels, 3, "."),
            "/" + random_string(path_parts, 2),
            rng.choice(verdicts),
        )
        for _ in range(60)
    ]
    sites += [("ab.com", "", "block"), ("a.a", "/", "allow"), ("a.a", "/", "block")]
    pattern_parts = [*labels, *path_parts, "*", "^", "^", ".", "?q="]
    patterns = [
        (
            random_string(pattern_parts, 3) + random_string(pattern_parts, 3),
            rng.random() < 0.3,
            rng.choice(verdicts),
        )
        for _ in range(200)
    ]
    urls = [
        f"http://{random_string([*labels, 'COM', 'É'], 4, '.')}{random_string(path_parts, 4)}{random_string(['', '?q=a', '#x'], 2)}"
        for _ in range(1200)
    ]
    urls += [
        None,
        None,
        "",
        "ab.com/",
        "x://",
        "x://ab.com",
        "x://ab.com\n",
        "?u=x://ab.com?/",
    ]
    sites_df = make_df(
        spark, [*sites, (None, "/", "block"), ("a", "/", None)], SITE_RULE_SCHEMA
    )
    patterns_df = make_df(
        spark,
        [*patterns, (None, None, "block"), ("", True, "block")],
        PATTERN_RULE_SCHEMA,
    )
    rules = build_site_rules(sites_df).union(build_pattern_rules(patterns_df))
    pages = with_conflicting_columns(
        make_df(spark, [(url,) for url in urls], "url string")
    )
    expected = [match_url_by_brute_force(url, sites, patterns) for url in urls]
    assert (
        len({row[3] for row in expected}) > 8 and len({row[5] for row in expected}) > 15
    )
    assert_same_rows(
        check_and_drop_conflicting_columns(apply_url_rules(pages, rules)), expected
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    patterns = [
        (pattern, False, "block") for pattern in ("/shop/rare/", "/shop/rare", "ra*")
    ]
    tokens = make_df(spark, zip(["", "shop", "rare", "", "shop", ""]), "token string")
    index = url_filter._index_by_rarest_token(
        build_pattern_rules(make_df(spark, patterns, PATTERN_RULE_SCHEMA)), tokens
    )
    token_by_rule = dict(index.select("name", "token").collect())
    assert token_by_rule == {"/shop/rare/": "rare", "/shop/rare": "shop", "ra*": ""}
