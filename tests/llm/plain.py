"""Brute-force reference implementations of the corpus operators, and synthetic corpora for comparison tests."""

import hashlib
import html
import itertools
import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loanstrata.sources.tables import create_small_table
from tests.support import get_data_dir

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ä b c 😀 \x00 \x1c\x85 İ K",
    "a\n\na\r\na\n",
    "x" * 5000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def generate_prose(seed: int, word_count: int) -> str:
    """Generate synthetic sentences with a total of `word_count` words."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "bel",
        "cor",
        "di",
        "en",
        "fa",
        "gu",
        "hé",
        "is",
        "lo",
        "mu",
        "ne",
        "or",
        "ra",
        "st",
        "tü",
    ]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    ]
    return " ".join(
        word + "." * (i % 11 == 10 or i == word_count - 1)
        for i, word in enumerate(tokens)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns."""
    names = (
        "row",
        "result",
        "doc",
        "node",
        "key",
        "size",
        "edges",
        "lines",
        "gaps",
        "pieces",
        "epoch",
        "_salt",
        "a.b",
    )
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in names])


def load_sample_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{table_name}.parquet").to_pylist()


def load_sample_texts(scale: str = "sf0.001") -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in load_sample_rows("documents", scale)}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def shingle_set(text: str | None, shingle_size: int = 5) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def near_duplicate_groups(
    texts: Mapping[int, str | None],
) -> set[tuple[int, int, int, bool]]:
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(doc_ids, 2)
    }:
        if b not in groups[a] and 100 * (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in texts
    }


def repeated_spans(
    texts: Sequence[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's duplicated byte spans and the bytes that remain after removing them."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[start : start + window_size]
        for content in contents
        for start in range(len(content) - window_size + 1)
    )
    results = []
    for content in contents:
        keep_mask = bytearray(b"\1" * len(content))
        for start in range(len(content) - window_size + 1):
            if window_counts[content[start : start + window_size]] > 1:
                keep_mask[start : start + window_size] = bytes(window_size)
        results.append(
            (
                [match.span() for match in re.finditer(b"\0+", keep_mask)],
                bytes(itertools.compress(content, keep_mask)),
            )
        )
    return results


def shared_spans(
    texts: Sequence[str | None], ngram_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's word spans covered by n-grams that also occur in another text."""
    ngrams_by_doc = [
        [
            tuple(tokens[start : start + ngram_size])
            for start in range(len(tokens) - ngram_size + 1)
        ]
        for tokens in map(words, texts)
    ]
    doc_frequency = Counter(ngram for ngrams in ngrams_by_doc for ngram in set(ngrams))
    results = []
    for ngrams in ngrams_by_doc:
        shared_mask = bytearray(len(ngrams) + ngram_size)
        for start, ngram in enumerate(ngrams):
            if doc_frequency[ngram] > 1:
                shared_mask[start : start + ngram_size] = b"\1" * ngram_size
        results.append([match.span() for match in re.finditer(b"\1+", shared_mask)])
    return results


def mix_targets(source_sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    """Allocate targets using cyclic weights 1, 2, 3, capping each at 3x its source size and redistributing the excess."""
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            itertools.cycle([1, 2, 3]),
        )
    )
    targets, budget = {}, sum(source_sizes.values())
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3.0 * source_sizes[source]
            for source in shares
            if shares[source] > 3 * source_sizes[source]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def reference_license_scan(
    text: str | None,
) -> tuple[int, int, int | None, int | None, str]:
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )
    phrases = {
        "mit": "under the mit license",
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
    }
    matches = [
        (start, label)
        for label, phrase in zip(phrases, map(str.split, phrases.values()), strict=True)
        for start in range(len(tokens))
        if tokens[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def reference_secret_scan(text: str | None) -> tuple[int, int, int, str]:
    text = text or ""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        (
            (kind, match)
            for kind, matches in matches_by_kind.items()
            for match in matches
        ),
        key=lambda s: s[1].start(),
    )
    return *map(len, matches_by_kind.values()), sha256(
        ",".join(f"{kind}:{match.start()}:{match.end()}" for kind, match in spans)
    )


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * repeated_word_count > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def extract_article_text(page_html: str | None) -> str:
    """Extract the article text, assuming a single `article` element of headings, paragraphs and bold tags."""
    article = "".join(re.findall("(?s)<article>(.*)</article>", page_html or ""))
    blocks = (
        " ".join(html.unescape(part).split())
        for part in re.split("<[^>]*>", re.sub("</?b>", "", article))
    )
    return "\n".join(filter(None, blocks))
