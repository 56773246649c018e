import hashlib

import pytest

import corpus_pipeline
from tallyhouse.llm.bpe import Vocabulary
from tallyhouse.llm.tables import read_documents
from tests.llm.corpus import (
    make_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_quality import generate_sample_text


def test_each_stage_drops_expected_documents(spark, tmp_path):
    footer = generate_text(500, 70)
    benchmark_text = generate_text(501, 30)
    original = generate_text(502, 150).capitalize()
    texts = {n: generate_sample_text(n) for n in range(120)} | {
        200: f"{generate_sample_text(200)}\n{footer}",
        202: f"{generate_sample_text(202)}\n{footer}",
        204: f"{original}.",
        206: f"{original}.",
        208: f"{original} too.",
        210: f"{generate_sample_text(210)} {benchmark_text}",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "en", "web", len(text)) for n, text in texts.items()],
        labels=[(n, 1 - n % 2, 0) for n in texts],
        benchmark=[(1, benchmark_text)],
    )
    docs_df, dropped_by_stage = (
        with_conflicting_columns(read_documents(spark, data_dir)),
        {},
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == expected_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        dropped_by_stage[name] = remaining_ids - {
            row.doc_id for row in docs_df.collect()
        }
        remaining_ids -= dropped_by_stage[name]
    assert list(dropped_by_stage.values()) == [
        set(range(1, 120, 2)),
        {206},
        {208},
        {210},
        set(),
    ]

    texts[202], tokens = generate_sample_text(202), Vocabulary.read().tokens.to_pylist()
    for row in docs_df.collect():
        text = texts[row.doc_id].encode()
        assert b"".join(tokens[n] for n in row.token_ids) == text
        assert row.decoded_sha256 == hashlib.sha256(text).hexdigest()


def test_line_dedup_stage_drops_duplicate_document_with_mixed_line_lengths(
    spark, empty_corpus
):
    text = "\n".join(generate_text(n, 70 if n % 2 else 9) for n in range(5))
    docs_df = make_df(spark, enumerate([text, text]))
    deduped_df = corpus_pipeline.deduplicate_lines(spark, docs_df, empty_corpus)
    assert [(row.doc_id, row.text) for row in deduped_df.collect()] == [(0, text)]


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_rerun_reuses_output_for_edge_case_and_empty_corpora(
    spark, corpus, request, tmp_path
):
    data_dir = request.getfixturevalue(corpus)
    first_run_df, resumed_df = (
        corpus_pipeline.run(spark, data_dir, str(tmp_path)) for _ in range(2)
    )
    assert first_run_df.inputFiles() == resumed_df.inputFiles()
    rows = resumed_df.collect()
    assert bool(rows) == (corpus == "odd_corpus")
    assert len({row.decoded_sha256 for row in rows}) == len(rows)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)
