import random

import numpy as np
import pyarrow as pa

from loanstrata.llm import queries, shingles
from loanstrata.llm.components import connected_components
from loanstrata.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from loanstrata.sources.tables import create_small_table
from tests.llm import plain
from tests.support import get_data_dir


def make_sequential_text(start: int, shingle_count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + shingle_count + 4))


def apply_random_edits(text: str, seed: int, edit_count: int) -> str:
    tokens = text.split()
    for i in random.Random(seed).sample(range(len(tokens)), edit_count):
        tokens[i] = f"edit{seed}"
    return " ".join(tokens)


def test_sample_corpus_matches_brute_force(spark):
    groups_df = queries.near_duplicate_groups(spark, get_data_dir("sf0.01"))
    assert set(groups_df.collect()) == plain.near_duplicate_groups(
        plain.load_sample_texts("sf0.01")
    )


def test_finds_all_near_duplicates_in_oversized_lsh_buckets(spark, no_broadcasts):
    """With one row per LSH band and a small block size, most matching pairs cross block boundaries."""
    passage = plain.generate_prose(1, 60)
    base_text = plain.generate_prose(2, 120)
    texts = [
        passage,
        *(f"{passage} {plain.generate_prose(10 + i, 25)}" for i in range(20)),
    ]
    texts += [
        apply_random_edits(text, seed, 1) for seed, text in enumerate(texts[1:12])
    ]
    texts += [
        apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(25)
    ] + [base_text] * 30
    texts += [
        make_sequential_text(0, 70),
        make_sequential_text(10, 70),
        make_sequential_text(1000, 70),
        make_sequential_text(1011, 70),
    ]
    texts += [
        *plain.EDGE_CASE_TEXTS,
        *plain.EDGE_CASE_TEXTS,
        "Few  WORDS",
        "few\nwords ",
        "few words here",
        "É a",
        "é a",
    ]
    settings = NearDuplicateSettings(bands=12, band_rows=1, block_texts=4)
    actual = near_duplicate_groups(
        plain.documents(spark, enumerate(texts)), settings
    ).collect()
    assert set(actual) == plain.near_duplicate_groups(dict(enumerate(texts)))
    retained_texts = {texts[row.doc_id] for row in actual if row.kept}
    assert (
        make_sequential_text(10, 70) not in retained_texts
        and make_sequential_text(1011, 70) in retained_texts
    )


def test_deduplication_preserves_columns_and_unmatchable_rows(spark):
    long_text = plain.generate_prose(3, 40_000)
    rows = [(2, long_text), (1, long_text + " end"), (None, long_text)]
    rows += [(3, "twice"), (3, "twice"), (4, "TWICE"), (5, None)]
    docs_df = plain.with_clashing_columns(plain.documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        3,
        3,
        5,
    ]


def test_minhash_signatures_use_circular_shifts_and_estimate_jaccard_similarity():
    shingle_sets = shingles.hash_shingles(
        pa.array([make_sequential_text(0, 3000), make_sequential_text(1000, 3000)]), 5
    )
    signatures = shingles.minhash_signatures(shingle_sets, 400, seed=0)
    initial_permutation, shifts = shingles._permutations(0, 400)
    positions = initial_permutation[
        shingle_sets[0] >> np.uint64(64 - shingles._UNIVERSE_BITS)
    ]
    assert [np.roll(shifts[:, 0], -k)[positions].min() for k in (0, 1, 399)] == list(
        signatures[0, [0, 1, 399]]
    )
    assert 0.42 < (signatures[0] == signatures[1]).mean() < 0.58


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(1, 30), 29)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 200)), (7, 7)]
    actual = dict(
        connected_components(
            create_small_table(spark, edges, "a long, b long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(2, 30), 1) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
