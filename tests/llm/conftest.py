import math

import pytest

from tests.llm.corpus import generate_text, write_corpus


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Edge-case corpus with nulls, duplicate rows and IDs, and empty, wordless and very long texts."""
    passage = generate_text(1, 30)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n"),
        (4, "?!"),
        (5, f"{generate_text(2, 40)}\n{passage.upper()}"),
        (5, f"{generate_text(2, 40)}\n{passage.upper()}"),
        (5, generate_text(3, 50)),
        (None, f"Straße 東京 😀\x00{passage}"),
        (None, None),
        (-7, generate_text(4, 40_000) + " " + passage),
        (2**62, "x" * 100_000),
        (9, "Short, item"),
    ]
    urls = [
        None,
        "",
        "a.com/en/",
        "HTTP://WWW.Example.COM/en/?a#b",
        "a://net",
        "://É.net/es/",
    ]
    vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1], [1], [1, 2]]
    benchmark_items = [
        (10, passage),
        (10, passage),
        (9, passage),
        (3, "short item"),
        (4, None),
        (5, "."),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[(*row, None, [None, "web"][n % 2]) for n, row in enumerate(docs)],
        labels=[(5, 1), (5, 1), (-7, 1), (None, 0), (3, None), (4, 0), (2, 0)],
        benchmark=benchmark_items,
        pages=[(n // 2 or None, url) for n, url in enumerate([*urls, *urls])],
        embeddings=[
            (None, [1]),
            *((20 * n, vector) for n, vector in enumerate(vectors)),
        ],
    )
