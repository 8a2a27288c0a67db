"""Detect and mask credentials using regexes for known formats and a randomness model for others."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ridetally.functions import ColumnOrName
from ridetally.llm.batches import map_texts
from ridetally.llm.markov import RandomnessModel

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
# Known secret formats, as (regex, capture group of the value, minimum value length).
PATTERNS = {
    "assign": (
        re.compile(
            rf"""(?ai)({_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        8,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
RANDOM_TOKEN_KIND = "random"

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_LETTER = re.compile("[A-Za-z]")


class Span(NamedTuple):
    """The range of a full match in code points, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects `PATTERNS` matches, plus any other tokens that the model classifies as random.

    A token is a run of at least `min_length` key characters containing at least one letter. It is
    random if its log-likelihood ratio is at least `min_evidence` plus `min_evidence_per_character`
    times its length. Shorter strings are only detected by `PATTERNS`.

    Each text is scanned in full and independently, so duplicate rows get the same result. A null
    text has no spans.
    """

    model: RandomnessModel
    min_length: int = 16
    min_evidence: float = 4.0
    min_evidence_per_character: float = 0.2

    def spans(self, text: ColumnOrName = "text") -> Column:
        """Return an array of `Span` structs, sorted by start, then by kind in declaration order."""

        def find_spans(texts: pa.Array) -> list[list[Span]]:
            spans_by_row = dict(self._scan(texts))
            return [spans_by_row.get(row, []) for row in range(len(texts))]

        return map_texts(
            text, find_spans, "array<struct<kind: string, start: bigint, end: bigint>>"
        )

    def masked(self, text: ColumnOrName = "text", mask: str = "[REDACTED]") -> Column:
        """Replace each span with `mask`, merging overlapping spans. A null text becomes empty."""

        def mask_texts(texts: pa.Array) -> pa.Array:
            masked_texts = [None] * len(texts)
            for row, spans in self._scan(texts):
                masked_texts[row] = _mask_spans(texts[row].as_py(), spans, mask)
            return pc.coalesce(pa.array(masked_texts, texts.type), texts)

        return map_texts(text, mask_texts, "string")

    def _scan(self, texts: pa.Array) -> Iterator[tuple[int, list[Span]]]:
        """Yield each row that has spans. A fast prefilter skips texts that cannot match."""
        token_pattern = re.compile(f"({_KEY_CHARACTER}{{{self.min_length},}})={{0,2}}")
        prefilter = f"(?i:{_SECRET_KEYWORDS})|AKIA|{_KEY_CHARACTER}{{{min(self.min_length, 32)}}}"
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            text = texts[row].as_py()
            spans = [
                Span(kind, *match.span())
                for kind, (pattern, group, min_value_length) in PATTERNS.items()
                for match in pattern.finditer(text)
                if len(match[group]) >= min_value_length
            ]
            if spans := spans + self._random_spans(token_pattern, text, spans):
                yield row, sorted(spans, key=lambda span: span.start)

    def _random_spans(
        self, token_pattern: re.Pattern, text: str, known_spans: list[Span]
    ) -> list[Span]:
        covered = bytearray(len(text))
        for _, start, end in known_spans:
            covered[start:end] = b"\1" * (end - start)
        matches = [
            match
            for match in token_pattern.finditer(text)
            if _LETTER.search(match[1]) and covered.find(0, *match.span(1)) >= 0
        ]
        log_ratios = self.model.log_likelihood_ratios([match[1] for match in matches])
        return [
            Span(RANDOM_TOKEN_KIND, *match.span())
            for match, log_ratio in zip(matches, log_ratios)
            if log_ratio
            >= self.min_evidence + self.min_evidence_per_character * len(match[1])
        ]


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
