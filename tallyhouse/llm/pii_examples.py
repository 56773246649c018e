"""Training examples for the span model: synthetic PII inserted into text from a corpus.

Few corpora have PII labels, and real PII should not be retained for training, so values are
generated from the templates below. Hard negatives (numbers and cue words that are not PII) teach
the model to avoid false positives.
"""

import random
import re
import string
from collections.abc import Sequence

from tallyhouse.llm.span_crf import Span
from tallyhouse.llm.span_features import luhn_sum

# Templates by entity kind. < and > delimit the entity. In braces, a|b is a random choice, a name
# refers to a value generator in _ExampleGenerator, and a letter with a count or range draws that
# many characters from the corresponding entry of _ALPHABETS.
FORMATS = {
    "email": [
        "<{word}{.|_|-|+}{word}@{word}.{tld}>",
        "<{word}{|.}{d2}@{word}{d0-1}.{word}.{tld}>",
        "<{word}@{word}.{tld}>",
        "<{word} at {word} dot {tld}>",
        "<{word} [at] {word} [dot] {tld}>",
        "<{word}{(at)|[at]| @ }{word}.{tld}>",
    ],
    "ip": [
        "<{byte}.{byte}.{byte}.{byte}>",
        "<{h4}:{h3-4}:{h1-4}:{h4}:{h1-4}:{h4}:{h3-4}:{h4}>",
        "<{2001|fe80|2a02}:{h3-4}::{h1-4}>",
    ],
    "card": ["<{card}>"],
    "phone": [
        "<+1 ({d3}) {d3}-{d4}>",
        "<+{d2} {d2-4} {d3-4} {d4}>",
        "<({d3}) {d3}-{d4}>",
        "<{d3}-{d3}-{d4}>",
        "<{d3}.{d3}.{d4}>",
        "{Tel.|tel:|Phone:|phone|call} <0{d2-4} {d6-7}>",
    ],
    "ssn": ["{|SSN |SSN: }<{d3}-{d2}-{d4}>"],
    "iban": [
        "<{DE|FR|ES|AT}{d2} {d4} {d4} {d4} {d4} {d2-4}>",
        "{IBAN |IBAN: |}<{DE|ES}{d20}>",
        "<{GB|NL|IE}{d2} {U4} {d4} {d4} {d4} {d2}>",
    ],
    "secret": [
        "<AKIA{K16}>",
        "<AKIA{U16}>",
        "<ghp_{m36}>",
        "{password|Password|secret|token|api_key}{=|: | = }<{m8-24}>",
        "{password|secret|token|api_key}{=|: }<{h16-40}>",
        '{password|secret|token|api_key}{=| = |: }"<{h16-40}>"',
    ],
    "name": [
        "{Mr|Mrs|Ms|Dr|Prof}{.|} <{Word} {Word}>",
        "{my name is|Name:|Dear} <{Word} {Word}>",
        "{Mr|Mrs|Ms|Dr|Prof}{.|} <{Word}>{,| said| and}",
    ],
    "address": [
        "<{d1-4} {Word} {Street|Avenue|Road|Lane|Drive|Boulevard}>",
        "<{d1-4} {Word} {Word} {Street|Avenue|Road|Lane|Drive|Boulevard}>",
    ],
}
HARD_NEGATIVE_FORMATS = [
    "{d1-4}{|%| km|th|s}",
    "{d1-4} {Word} {Word}",
    "{19|20}{d2}-{d2}-{d2}",
    "{d1-2}{/|.}{d1-2}{/|.}20{d2}",
    "{d1-2}:{d2}{|:00| pm}",
    "{version |Version |v|section |CC BY-NC }{d1}{|.0|.1.2}",
    "{$|€|}{d1-3},{d3}.{d2}",
    "{pages |}{d1-4}-{d1-4}",
    "{order|invoice|item|No.} {d5-18}",
    "ISBN 978-{d1}-{d3}-{d5}-{d1}",
    "{commit|checksum|build} {h7-40}",
    "{word}{d1-3}",
    "{U1-3}{d1-4}",
    "{U16-30}",
    "{U20}",
    "{d1-4} {d1-4} {d1-4} {d1-4}",
    "{word} {=|@} {d1-3}",
    "@{word}",
    "{the|a|The} {password|secret|token|key|name|dot|dear} {is|of|was|and}",
]

_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "U": string.ascii_uppercase,
    "K": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
}
_PLAIN_WORD = re.compile(r"[^\W\d_]{1,24}[.,;!?]?")
_FILLER_TEXT = (
    "As we said, it is all in the notes. They will be sent later, and then we can talk."
)


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` lines that mix words from ``passages`` with entities and hard negatives.

    Only plain words are used, so that PII in a passage is not learned as a negative example.
    """
    generator = _ExampleGenerator(passages, seed)
    return [generator.example() for _ in range(count)]


class _ExampleGenerator:
    def __init__(self, passages: Sequence[str], seed: int):
        self._random = random.Random(seed)
        self._words = list(
            filter(_PLAIN_WORD.fullmatch, " ".join([_FILLER_TEXT, *passages]).split())
        )
        self._values = {
            "word": self._word,
            "Word": lambda: self._word().capitalize(),
            "tld": lambda: self._random.choice(
                ["com", "org", "net", "de", "fr", "edu"]
            ),
            "byte": lambda: str(self._random.randrange(256)),
            "card": self._card,
        }

    def example(self) -> tuple[str, list[Span]]:
        choose = self._random.choice
        line, spans = self._context(), []
        for _ in range(choose([1, 1, 2])):
            kind = (
                choose([*FORMATS, "secret", "phone"])
                if self._random.random() < 0.6
                else None
            )
            rendered = re.sub(
                r"\{(.*?)\}",
                self._value,
                choose(FORMATS.get(kind, HARD_NEGATIVE_FORMATS)),
            )
            prefix, *rest = re.split("[<>]", rendered)
            line += prefix
            if kind:
                spans.append(Span(kind, len(line), len(line) + len(rest[0])))
            line += (
                "".join(rest) + choose([" ", " ", " ", ", ", ". "]) + self._context()
            )
        return line.rstrip(), spans

    def _context(self) -> str:
        start = self._random.randrange(len(self._words))
        num_words = self._random.randrange(4)
        return "".join(f"{word} " for word in self._words[start : start + num_words])

    def _value(self, placeholder: re.Match) -> str:
        spec = placeholder[1]
        if spec in self._values:
            return self._values[spec]()
        if "|" in spec:
            return self._random.choice(spec.split("|"))
        length_range = list(map(int, spec[1:].split("-")))
        length = self._random.randint(length_range[0], length_range[-1])
        return "".join(self._random.choices(_ALPHABETS[spec[0]], k=length))

    def _word(self) -> str:
        return "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(3, 9))
        )

    def _card(self) -> str:
        payload = str(self._random.randrange(3 * 10**14, 7 * 10**14))
        card_number = payload + str(-luhn_sum(payload + "0") % 10)
        return self._random.choice(["", " ", "-", "."]).join(
            re.findall("....", card_number)
        )
