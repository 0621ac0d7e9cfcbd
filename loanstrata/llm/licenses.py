"""Licence detection using ordered signature rules.

Each text is tokenized into words, and only rules with a keyword among those words are evaluated. A detection
contained in another of equal or higher priority is suppressed: "GNU Lesser General Public License" is not also
reported as the General Public License, nor "CC BY-NC" as CC BY. The scan runs in a single pass without a shuffle.
"""

import functools
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.concurrency import repartition_small_scan
from loanstrata.llm import license_signatures as signatures
from loanstrata.llm.rows import sanitize_text, with_struct_fields
from loanstrata.llm.workers import chunked_udf

# Translation table: lowercases ASCII letters and maps non-alphanumeric ASCII to spaces. Other bytes are unchanged.
_WORD_BYTES = bytes(
    value if value > 127 or chr(value).isalnum() else 32 for value in range(256)
).lower()
_KEYWORDS = re.compile("<([^<>]+)>")
_VERSION_PREFIX = "(?:version |ver |v ?)?"

_DETECTION_SCHEMA = "label:string,start:long,end:long,confidence:double,is_base:boolean"
_DETECTION_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_())


@dataclass(frozen=True)
class Rule:
    """A detection rule; see `license_signatures` for the syntax. Base rules neither suppress nor get suppressed."""

    label: str
    signature: str
    priority: int
    confidence: float
    is_base: bool = False

    @property
    def keywords(self) -> list[bytes]:
        return _KEYWORDS.search(self.signature)[1].encode().split(b"|")

    @functools.cached_property
    def pattern(self) -> re.Pattern[bytes]:
        """The compiled signature regex. Matches include the space before the first word."""
        regex = _KEYWORDS.sub(r"(?:\1)", self.signature).replace("~", _VERSION_PREFIX)
        return re.compile(f" (?:{regex})(?= )".encode())


class Detection(NamedTuple):
    """A detected licence statement spanning the zero-based word offsets `[start, end)`."""

    label: str
    start: int
    end: int
    confidence: float
    is_base: bool


def _rules(
    by_label: dict[str, list[str]],
    priority: int,
    confidence: float,
    is_base: bool = False,
) -> list[Rule]:
    return [
        Rule(label, sig, priority, confidence, is_base)
        for label, sigs in by_label.items()
        for sig in sigs
    ]


RULES = (
    *_rules(signatures.BASE_PHRASES, priority=0, confidence=0.9, is_base=True),
    *_rules(signatures.NEGATIONS, priority=4, confidence=0.0),
    *_rules(signatures.LICENSE_TEXTS, priority=3, confidence=1.0),
    *_rules(signatures.build_versioned_signatures(), priority=2, confidence=0.9),
    *_rules(signatures.build_creative_commons_signatures(), priority=2, confidence=0.9),
    *_rules(signatures.NAMES, priority=2, confidence=0.8),
    *_rules(signatures.NOTICES, priority=1, confidence=0.5),
)


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add the columns `n_words`, `detections` (in text order), `labels` (distinct and sorted) and `score`.

    A word is a run of ASCII letters, digits and non-ASCII characters. The score is the highest detection
    confidence. Null texts and texts without detections get empty arrays and a score of 0.
    """
    scanner = Scanner(rules)
    detections_type = pa.list_(
        pa.struct(zip(Detection._fields, _DETECTION_TYPES, strict=True))
    )
    result_type = pa.struct({"n_words": pa.int64(), "detections": detections_type})

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text) for text in texts.cast(pa.binary()).to_pylist()],
            result_type,
        )

    scan_udf = chunked_udf(
        docs.sparkSession,
        scan_batch,
        f"n_words long, detections array<struct<{_DETECTION_SCHEMA}>>",
    )
    summary_columns = {
        "labels": F.array_sort(F.array_distinct("detections.label")),
        "score": F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)),
    }
    return with_struct_fields(
        repartition_small_scan(docs), scan_udf(sanitize_text(text_column))
    ).withColumns(summary_columns)


class Scanner:
    """Applies ordered rules to a text, using an inverted keyword index to select the candidate rules."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._gated: dict[bytes, list[int]] = {}
        for index, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated.setdefault(keyword, []).append(index)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count and the detections for a UTF-8 text."""
        words = text.translate(_WORD_BYTES).split()
        rule_indices = {
            index
            for keyword in self._keywords.intersection(words)
            for index in self._gated[keyword]
        }
        if not rule_indices:
            return len(words), []
        normalized = b" ".join([b"", *words, b""])
        matches = [
            match
            for index in sorted(rule_indices)
            for match in _find_matches(self._rules[index], normalized)
        ]
        return len(words), list(_suppress_overlaps(matches))


def _find_matches(rule: Rule, normalized: bytes) -> Iterator[tuple[int, int, Rule]]:
    word_offset = byte_offset = 0
    for match in rule.pattern.finditer(normalized):
        word_offset += normalized.count(b" ", byte_offset, match.start())
        byte_offset = match.start()
        yield word_offset, word_offset + match[0].count(b" "), rule


def _suppress_overlaps(matches: Iterable[tuple[int, int, Rule]]) -> Iterator[Detection]:
    """Suppress contained matches, sweeping left to right, longest first. Break ties by priority, then rule order."""
    max_end_by_priority: dict[int, int] = {}
    for start, end, rule in sorted(
        matches, key=lambda match: (match[0], -match[1], -match[2].priority)
    ):
        if not rule.is_base:
            if any(
                priority >= rule.priority and max_end >= end
                for priority, max_end in max_end_by_priority.items()
            ):
                continue
            max_end_by_priority[rule.priority] = end
        if rule.label:
            yield Detection(rule.label, start, end, rule.confidence, rule.is_base)
