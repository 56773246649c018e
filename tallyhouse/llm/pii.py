"""Finding and masking personal data and secrets in text.

Four fixed patterns find e-mail addresses, IPv4 addresses, payment cards and international phone
numbers, and what they find always stays. A span model adds what they cannot: spelled-out addresses,
national phone formats, account numbers, keys and passwords, titled names and street addresses.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
)

from tallyhouse.llm.arrays import offsets_of, owners_of
from tallyhouse.llm.frames import bounded_sample, per_text, text_or_empty
from tallyhouse.llm.pii_examples import FORMATS, invented_examples
from tallyhouse.llm.span_crf import Span, SpanModel, fit_span_model
from tallyhouse.llm.span_features import ANCHORED_LINE, luhn_sum

# The e-mail pattern takes in a run of letters even without a domain, and the IP pattern only starts
# where digits start. That changes no result, but keeps a long run from being tried at every place.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]++(?:[\x20-][0-9]++)*"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

_SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
_PASSAGE_CHARS = 200


def fit_pii_model(
    docs: DataFrame, max_passages: int = 1000, n_examples: int = 5000, seed: int = 0
) -> SpanModel:
    """Train the span model on ``n_examples`` invented lines that read like ``docs``.

    Their words come from a short passage of each of at most ``max_passages`` documents. With marked
    lines of your own, call :func:`fit_span_model` instead.
    """
    room = greatest(length("text") - _PASSAGE_CHARS, lit(1))
    passage = substring("text", (pmod(F.hash("text"), room) + 1), _PASSAGE_CHARS)
    passages = docs.filter("text != ''").select(
        make_valid_utf8(passage).alias("passage")
    )
    sample = bounded_sample(passages, max_passages, docs.count())["passage"].to_pylist()
    return fit_span_model(invented_examples(sample, n_examples, seed), tuple(FORMATS))


def with_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with the ``spans`` found in their whole text, by start and then by kind.

    A span has its ``kind``, its ``start`` and ``end`` in code points (end exclusive), and whether
    it was found ``by_pattern``. Matches of different patterns may overlap. The model adds no span
    that lies inside one of theirs. Every row is returned, repeated ones too. A null text has no
    spans, and bytes that are not UTF-8 are read as U+FFFD.
    """
    text = make_valid_utf8(text_or_empty())
    return docs.withColumn(
        "spans", per_text(partial(_spans, model=model), _SPANS, text)
    )


def masked(text: Column | str, spans: Column | str) -> Column:
    """``text`` with a label like ``<EMAIL>`` in place of its ``spans``. Null stays null.

    Spans that overlap become one, with the label of the first.
    """

    @arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), found.to_pylist())
        return pa.array(
            [text and "".join(_masked(text, own)) for text, own in rows], pa.string()
        )

    return mask(make_valid_utf8(text), spans)


def pattern_spans(text: str) -> list[Span]:
    """The leftmost, non-overlapping matches of each pattern that also pass its check."""
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0])
    ]


def _is_valid(kind: str, match: str) -> bool:
    if kind == "email":
        return "@" in match
    if kind == "ip":
        return all(float(part) <= 255 for part in match.split("."))
    digits = re.sub("[^0-9]", "", match)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return 9 <= len(digits) <= 15


def _spans(texts: pa.Array, model: SpanModel) -> pa.Array:
    """No span crosses a line and each has an anchor, so only such lines are taken apart."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    counts = lists.value_lengths().to_numpy()
    owners = owners_of(counts)
    starts = offsets_of(pc.utf8_length(lines).to_numpy() + 1)
    shifts = starts[:-1] - starts[offsets_of(counts)[owners]]
    anchored = pc.indices_nonzero(
        pc.match_substring_regex(lines, ANCHORED_LINE)
    ).to_numpy()
    rank = {kind: n for n, kind in enumerate(dict.fromkeys([*PATTERNS, *model.kinds]))}
    found = [[] for _ in range(len(texts))]
    chosen = lines.take(anchored).to_pylist()
    for number, line, modelled in zip(anchored, chosen, model.find(chosen)):
        spans = sorted(
            _combined(line, modelled), key=lambda span: (span[1], rank[span[0]])
        )
        shift = int(shifts[number])
        found[owners[number]] += [
            (kind, a + shift, b + shift, how) for kind, a, b, how in spans
        ]
    return pa.array(found, pa.list_(_SPAN))


def _combined(line: str, modelled: list[Span]) -> list[tuple[str, int, int, bool]]:
    """The spans of the patterns, and those of the model that reach beyond them."""
    matched = pattern_spans(line)
    covered = bytearray(len(line))
    for _, start, end in matched:
        covered[start:end] = b"\1" * (end - start)
    added = [span for span in modelled if 0 in covered[span.start : span.end]]
    return [(*span, True) for span in matched] + [(*span, False) for span in added]


def _masked(text: str, spans: list[dict] | None) -> Iterator[str]:
    reached = 0
    for span in spans or ():
        if span["start"] >= reached:
            yield f"{text[reached : span['start']]}<{span['kind'].upper()}>"
        reached = max(reached, span["end"])
    yield text[reached:]
