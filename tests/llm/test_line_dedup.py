import random
from itertools import combinations

import pyarrow as pa
import pytest

from tallyhouse.llm import line_dedup
from tallyhouse.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_df,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def extract_removable_chunks(text):
    """Return the start line index and the lines of each removable chunk in ``text``."""
    batch = pa.record_batch({"document": [0], "text": pa.array([text], pa.string())})
    lines = (text or "").split("\n")
    chunks = next(ChunkingConfig().chunks([batch])).to_pylist()
    return [
        (c["start"], tuple(lines[c["start"] : c["start"] + c["lines"]])) for c in chunks
    ]


def deduplicate_sequentially(rows):
    """Compute the expected rows by keeping each chunk's first occurrence in ``doc_id`` order."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        removed_indices = set()
        for start, lines in extract_removable_chunks(text):
            removed_indices |= (
                set(range(start, start + len(lines))) if lines in seen else set()
            )
            seen.add(lines)
        deduped_text = text and "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed_indices
        )
        results[doc_id, text] = (doc_id, deduped_text, len(removed_indices))
    return [results[row] for row in rows]


def generate_lines(seed, num_lines):
    return "\n".join(generate_text(100 * seed + n, 4 + n % 9) for n in range(num_lines))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    boilerplate = [
        generate_lines(1, 30),
        generate_lines(2, 12),
        generate_text(3, 70) + " é😀",
        "}",
        "",
        "Menu\r",
    ]
    texts = [
        "\n".join(
            rng.choice([*boilerplate, generate_lines(rng.randint(10, 998), 3)])
            for _ in range(n % 7)
        )
        for n in range(80)
    ]
    edge_cases = [
        (None, boilerplate[0]),
        (90, None),
        (91, "\n\n\n"),
        (92, "\n\n\n"),
        (6, "another text"),
    ]
    return [
        *enumerate(texts),
        (6, texts[6]),
        (93, generate_lines(4, 9) * 400),
        *edge_cases,
    ]


def test_keeps_only_first_occurrence_of_each_chunk(spark, rows):
    deduped_df = remove_repeated_chunks(
        with_conflicting_columns(make_df(spark, rows[::-1]))
    )
    expected = deduplicate_sequentially(rows)
    assert sum(num_removed > 0 for *_, num_removed in expected) > 30
    assert_same_rows(check_and_drop_conflicting_columns(deduped_df), expected)


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "hash_rows", lambda columns: columns[0].view("uint64") * 0
    )
    text_a = generate_text(1, 70)
    text_b = generate_text(2, 70)
    deduped_df = remove_repeated_chunks(
        make_df(spark, enumerate([text_a, text_b, text_a]))
    )
    assert_same_rows(deduped_df.collect(), [(0, text_a, 0), (1, text_b, 0), (2, "", 1)])


def test_chunk_boundaries_are_shift_resistant():
    passage = generate_lines(1, 90)
    baseline_chunks = {lines for _, lines in extract_removable_chunks(passage)}
    for shift in range(1, 9):
        text = "\n".join(
            [generate_lines(20 + shift, shift), passage, generate_lines(9, 2)]
        )
        assert (
            len(
                baseline_chunks - {lines for _, lines in extract_removable_chunks(text)}
            )
            <= 3
            < len(baseline_chunks) / 2
        )


def test_removes_entire_duplicate_footer_after_paragraph(spark):
    bodies = [generate_text(n, 70) for n in range(9)]
    footer = generate_lines(1, 7)
    deduped_df = remove_repeated_chunks(
        make_df(spark, enumerate(f"{body}\n{footer}" for body in bodies))
    )
    expected = [
        (n, body, 7) if n else (n, f"{body}\n{footer}", 0)
        for n, body in enumerate(bodies)
    ]
    assert_same_rows(deduped_df.collect(), expected)


def test_preserves_isolated_short_lines(spark):
    texts = [
        f"Summary\n{generate_text(n, 70)}\n\n\n{generate_text(10 + n, 70)}\n}}"
        for n in range(3)
    ]
    deduped_df = remove_repeated_chunks(make_df(spark, enumerate(texts)), count_as=None)
    assert_same_rows(deduped_df.collect(), enumerate(texts))


def test_duplicate_document_with_mixed_line_lengths_becomes_empty(spark):
    text = "\n".join(
        [
            "Title",
            generate_text(1, 70),
            generate_text(2, 9),
            generate_text(3, 70),
            "",
            "",
            generate_text(4, 70),
            "}",
        ]
    )
    deduped_df = remove_repeated_chunks(make_df(spark, enumerate([text, text])))
    assert_same_rows(deduped_df.collect(), [(0, text, 0), (1, "", 8)])


def test_removes_short_line_only_when_repeated_with_adjacent_paragraph(spark):
    prefix = generate_text(1, 70)
    short_line = generate_text(2, 9)
    suffix = generate_text(3, 70)
    unique_paragraph = generate_text(4, 70)
    docs = [
        [prefix, short_line, suffix],
        [prefix, short_line, unique_paragraph],
        [short_line, suffix],
        [suffix, short_line],
    ]
    deduped_df = remove_repeated_chunks(make_df(spark, enumerate(map("\n".join, docs))))
    expected = [
        (0, "\n".join(docs[0]), 0),
        (1, unique_paragraph, 2),
        (2, "", 2),
        (3, short_line, 1),
    ]
    assert_same_rows(deduped_df.collect(), expected)


def test_duplicate_document_with_many_short_or_blank_lines_becomes_empty(spark):
    text = "\n".join([*map(str, range(200)), "", "", "", generate_text(1, 70), ""])
    deduped_df = remove_repeated_chunks(make_df(spark, enumerate([text, text])))
    assert_same_rows(deduped_df.collect(), [(0, text, 0), (1, "", 205)])


def test_removes_duplicate_runs_of_short_lines_regardless_of_context(spark):
    rows, expected = [], []
    for n in range(24):
        num_lines = 2 + n % 4
        prefix = generate_lines(10 + n, 1 + n % 3)
        suffix = generate_lines(50 + n, 1)
        text = "\n".join([prefix, generate_lines(num_lines, num_lines), suffix])
        rows.append((n, text))
        expected.append(
            (n, text, 0) if n < 4 else (n, f"{prefix}\n{suffix}", num_lines)
        )
    assert_same_rows(remove_repeated_chunks(make_df(spark, rows)).collect(), expected)


def test_removed_lines_match_brute_force_deduplication(spark):
    rng = random.Random(1)
    line_pool = [
        letter * size
        for letter in "abc"
        for size in (0, 1, 7, 15, 16, 31, 32, 255, 256)
    ]
    docs = [rng.choices(line_pool, k=rng.randint(1, 12)) for _ in range(150)]
    docs += [[""] * 32, [""] * 32, [""] * 40, ["z" * 20] * 9, *docs[:10]]
    seen, expected = set(), []
    for doc_id, lines in enumerate(docs):
        removed_indices = set()
        for start, stop in combinations(range(len(lines) + 1), 2):
            passage = tuple(lines[start:stop])
            min_size = 256 if len(passage) == 1 else 32
            if (
                passage in seen
                and max(sum(map(len, passage)), len(passage) - 1) >= min_size
            ):
                removed_indices.update(range(start, stop))
            seen.add(passage)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        expected.append((doc_id, deduped_text, len(removed_indices)))
    deduped_df = remove_repeated_chunks(make_df(spark, enumerate(map("\n".join, docs))))
    assert_same_rows(deduped_df.collect(), expected)
