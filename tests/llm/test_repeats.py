import io
import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanstrata.llm import collection_bwt, queries
from loanstrata.llm.repeats import RepeatSettings, remove_repeats
from loanstrata.llm.segments import split_segments
from tests.llm import plain
from tests.support import get_data_dir


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=12), min_size=1, max_size=8
    )
)
def test_index_matches_sorted_suffixes(strings):
    text = [0, *(symbol for string in strings for symbol in [*string, 0])]
    suffixes = sorted(
        (text[start : text.index(0, start)], start) for start in range(1, len(text))
    )
    index = collection_bwt.build_index(
        np.array(text, np.uint8), (io.BytesIO(), io.BytesIO())
    )
    assert index.starts.tolist() == [start for _, start in suffixes]
    assert index.bwt.tolist() == [text[start - 1] for _, start in suffixes]
    assert index.lcp.tolist()[1:] == [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in itertools.pairwise(suffixes)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("a\0é", max_size=70), min_size=1, max_size=6), st.integers(8, 27)
)
def test_segmented_index_finds_all_repeated_windows(texts, width):
    doc_indices, columns = split_segments(pa.array(texts), width)
    rows = pa.table(columns).to_pylist()
    removed_offsets = [set() for _ in texts]
    segments = [
        texts[doc_idx].encode()[row["start"] :][: row["length"]]
        for doc_idx, row in zip(doc_indices, rows, strict=True)
    ]
    if rows:
        anchors = columns["anchor"].to_numpy()
        repeat_counts = columns["repeats"].to_numpy()
        segment_spans = collection_bwt.find_repeated_spans(
            segments, anchors, repeat_counts, width, (io.BytesIO(), io.BytesIO())
        )
        for segment_idx, start, end in zip(*segment_spans, strict=True):
            row = rows[segment_idx]
            end += (row["repeats"] - 1) * (row["length"] - width + 1)
            removed_offsets[doc_indices[segment_idx]].update(
                range(row["start"] + start, row["start"] + end)
            )
    assert removed_offsets == [
        {offset for span in spans for offset in range(*span)}
        for spans, _ in plain.repeated_spans(texts, width)
    ]


def assert_matches_brute_force(spark, rows, repeat_settings: RepeatSettings) -> None:
    docs_df = plain.with_clashing_columns(plain.documents(spark, rows))
    result_df = remove_repeats(docs_df, repeat_settings)
    assert result_df.columns == [*docs_df.columns, "removed_spans", "kept_bytes"]
    expected = plain.repeated_spans(
        [text for _, text in rows], repeat_settings.min_bytes
    )
    assert Counter(
        (row.doc_id, tuple(row.removed_spans), bytes(row.kept_bytes))
        for row in result_df.collect()
    ) == Counter(
        (doc_id, tuple(spans), kept_bytes)
        for (doc_id, _), (spans, kept_bytes) in zip(rows, expected, strict=True)
    )


def test_sample_corpus_matches_brute_force(spark):
    texts = plain.load_sample_texts()
    reference_results = plain.repeated_spans(list(texts.values()), 400)
    shared_word_counts = [
        sum(end - start for start, end in spans)
        for spans in plain.shared_spans(list(texts.values()), 51)
    ]
    expected = {
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            plain.sha256(kept_bytes),
            word_count,
            word_count > 0,
        )
        for (doc_id, text), (spans, kept_bytes), word_count in zip(
            texts.items(), reference_results, shared_word_counts, strict=True
        )
    }
    assert (
        set(queries.repeated_passages(spark, get_data_dir("sf0.001")).collect())
        == expected
    )


def test_handles_length_boundaries_overlaps_and_edge_case_rows(spark):
    at_threshold, below_threshold, split_text = (
        plain.generate_prose(seed, 200).encode("ascii", "ignore").decode()
        for seed in (1, 2, 3)
    )
    texts = [
        f"<{at_threshold[:400]}>",
        f"({at_threshold[:400]})",
        f"<{below_threshold[:399]}>",
        f"({below_threshold[:399]})",
    ]
    texts += [split_text[:300], split_text[300:600], split_text]
    texts += [
        "z" * 400,
        "y" * 401,
        "ab" * 30_000,
        f"{at_threshold[500:]}é",
        f"{at_threshold[500:]}è",
        *plain.EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{plain.generate_prose(4, 90)} {plain.generate_prose(5, 20_000)} {plain.generate_prose(4, 90)}"
    ]
    rows = [
        *enumerate(texts),
        (None, plain.generate_prose(6, 99)),
        (None, at_threshold),
        (0, plain.generate_prose(7, 99)),
    ]
    assert_matches_brute_force(
        spark, rows + [(99, plain.generate_prose(8, 99))] * 2, RepeatSettings()
    )


def test_skewed_keys_are_split_into_single_windows(spark, no_broadcasts):
    rng = random.Random(5)

    def random_padding() -> str:
        return "".join(rng.choices("abc", k=rng.randint(0, 25)))

    rows = [
        (
            doc_id,
            random_padding()
            + "a passage that all of them share"[: 24 + doc_id % 9]
            + random_padding(),
        )
        for doc_id in range(150)
    ]
    assert_matches_brute_force(
        spark, rows, RepeatSettings(min_bytes=30, shard_bytes=4000, key_segments=3)
    )


def test_shared_passages_over_fifty_short_words_are_reported_but_not_removed(
    spark, tmp_path
):
    over_limit, at_limit, within_doc = (
        [f"{letter}{n}" for n in range(count)]
        for letter, count in (("a", 51), ("b", 50), ("c", 51))
    )
    texts = [" ".join(["one", *over_limit, "two"]), "\n".join(["three", *over_limit])]
    texts += [
        " ".join(["one", *at_limit]),
        " ".join(["two", *at_limit]),
        " ".join([*within_doc, "and", *within_doc]),
        None,
    ]
    plain.documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id")
    actual = result_df.select(
        "n_removed", "n_shared_words", "has_shared_passage"
    ).collect()
    assert actual == [(0, 51, True)] * 2 + [(0, 0, False)] * 4


@pytest.mark.parametrize("width", [1, 13, 51])
def test_shared_words_match_brute_force(spark, no_broadcasts, width):
    rng = random.Random(width)
    shared_words = plain.generate_prose(9, 130).split()

    def random_padding() -> list[str]:
        return rng.choices(["a", "é"], k=rng.randint(0, 40))

    texts = [
        " ".join(
            random_padding()
            + shared_words[rng.randint(0, 60) :][: rng.randint(30, 99)]
            + random_padding()
        )
        for _ in range(90)
    ]
    texts += [
        "x " * 5000,
        "x\t" * 51,
        "y z " * 200,
        "y z " * 25,
        *plain.EDGE_CASE_TEXTS,
        *[plain.generate_prose(10, 200)] * 3,
    ]
    texts += [
        f"{plain.generate_prose(11, 60_000)} {plain.generate_prose(10, 70)}",
        f"{plain.generate_prose(12, 150)} " * 2,
    ]
    rows = [
        *enumerate(texts),
        (0, plain.generate_prose(13, 99)),
        *[(None, plain.generate_prose(14, 99))] * 3,
    ]
    docs_df = plain.with_clashing_columns(plain.documents(spark, rows))
    result_df = remove_repeats(docs_df, RepeatSettings(report_words=width))
    assert result_df.columns == [
        *docs_df.columns,
        "removed_spans",
        "kept_bytes",
        "shared_spans",
    ]
    expected = plain.shared_spans([text for _, text in rows], width)
    assert Counter(
        (row.doc_id, tuple(row.shared_spans)) for row in result_df.collect()
    ) == Counter(
        (doc_id, tuple(spans))
        for (doc_id, _), spans in zip(rows, expected, strict=True)
    )
