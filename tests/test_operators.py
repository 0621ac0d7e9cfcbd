"""Tests for the generic operators, checked against brute-force reference results."""

from collections import Counter
from fractions import Fraction
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanstrata.operators import medians
from loanstrata.operators.bootstrap import ratio_interval
from loanstrata.operators.clustering import assign_clusters, fit_centroids
from loanstrata.operators.markov import hitting_probabilities
from loanstrata.operators.ordered import (
    index_distinct_values,
    quantile,
    rank_values,
    with_centred_ranks,
)
from loanstrata.operators.runs import find_runs
from loanstrata.operators.sampling import repeat_rows, stratified_sample
from loanstrata.operators.tallies import add_tallies, tally_values, tally_sums
from loanstrata.session import with_defaults
from loanstrata.sources.tables import create_small_table
from tests.support import assert_tables_equal, to_sorted_rows


def always(nulls: int, values: int) -> bool:
    return True


@pytest.fixture(scope="module")
def awkward_columns() -> dict[str, list]:
    rng, size = np.random.default_rng(3), 2000
    arrays = {
        "wide": rng.normal(size=size) * 10.0 ** rng.integers(-200, 200, size),
        "last_digits": 1 + rng.integers(0, 5000, size) * 2.0**-52,
        "hot_value": np.where(
            rng.random(size) < 0.4, 65_000, rng.normal(65_000, 3, size)
        ),
        "two_camps": np.repeat([-1.0, 1.0], size // 2)
        * rng.uniform(100, 100.001, size),
        "infinite": np.concatenate(
            [[-np.inf, np.inf, np.inf], rng.normal(size=size - 3)]
        ),
    }
    columns = {name: values.tolist() for name, values in arrays.items()}
    return {
        **columns,
        "odd_count": [None, *columns["last_digits"][1:]],
        "all_null": [None] * size,
    }


def make_partitioned_df(spark, columns: dict[str, list]):
    schema = ", ".join(f"{name} double" for name in columns)
    return create_small_table(
        spark, zip(*columns.values(), strict=True), schema
    ).repartition(3)


def test_medians_are_exact(spark, awkward_columns):
    actual = medians.summarize_columns(
        make_partitioned_df(spark, awkward_columns), list(awkward_columns), always
    )
    for name, values in awkward_columns.items():
        non_null = [value for value in values if value is not None]
        median = np.median(non_null) if non_null else None
        assert actual[name] == medians.ColumnSummary(
            len(values) - len(non_null), len(non_null), median
        ), name


def test_approximate_medians_are_within_rank_error(spark, awkward_columns):
    names = [name for name in awkward_columns if name != "all_null"]
    actual = medians.summarize_columns(
        make_partitioned_df(spark, awkward_columns), names, always, rank_error=0.01
    )
    for name in names:
        values = np.array(
            [value for value in awkward_columns[name] if value is not None]
        )
        assert (
            max(
                (values < actual[name].median).mean(),
                (values > actual[name].median).mean(),
            )
            <= 0.51
        ), name


def test_quantiles_interpolate_like_numpy(spark, awkward_columns):
    groups = {
        "spread": awkward_columns["wide"],
        None: awkward_columns["hot_value"],
        "single": [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    ranks_df = rank_values(
        create_small_table(spark, rows, "key string, x double"), ["key"], "x"
    )
    probabilities = [0, 0.1, 0.5, 0.999, 1]
    for key, *actual in (
        ranks_df.groupBy("key")
        .agg(*[quantile("x", p) for p in probabilities])
        .collect()
    ):
        assert actual == pytest.approx(
            np.quantile(groups[key], probabilities), rel=1e-9, abs=0
        )


def test_centred_ranks_average_ties(spark, awkward_columns):
    columns = {name: awkward_columns[name] for name in ("hot_value", "infinite")}
    ranks = pd.DataFrame(columns).rank()
    expected = (ranks - ranks.mean()).itertuples(index=False, name=None)
    assert Counter(
        to_sorted_rows(with_centred_ranks(make_partitioned_df(spark, columns)))
    ) == Counter(expected)


def test_distinct_values_are_indexed_across_range_partitions(spark):
    words = [f"{i * 37 % 500}x" for i in range(1500)] + ["", "Ａ", "\U0001d538"]
    with with_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = index_distinct_values(
            create_small_table(spark, [[word] for word in words], "word string"),
            [],
            "word",
            "code",
        )
    assert dict(indexed_df.collect()) == {
        word: code for code, word in enumerate(sorted(set(words)))
    }


@pytest.mark.parametrize("cell_width", [1, 7, 1000])
def test_runs_are_independent_of_bucket_width(spark, cell_width):
    values = np.random.default_rng(5).choice(["a", "a", "a", "b", None], 120).tolist()
    df = create_small_table(
        spark,
        [("k", *entry) for entry in enumerate(values)],
        "key string, place int, value string",
    )
    expected, start = [], 0
    for run_number, (value, run_values) in enumerate(groupby(values), start=1):
        end = start + len(list(run_values))
        expected.append(
            (
                "k",
                run_number,
                value,
                start,
                end if end < len(values) else None,
                end - start,
            )
        )
        start = end
    df = df.unionByName(
        create_small_table(
            spark, [("rare", 0, "a"), ("rare", 1, "a")], df.schema.toDDL()
        )
    )
    for hot_key_threshold in (2, len(values)):
        runs_df = find_runs(
            df,
            "key",
            "place",
            "value",
            F.floor(F.col("place") / cell_width),
            hot_key_threshold,
        )
        assert Counter(to_sorted_rows(runs_df)) == Counter(
            [*expected, ("rare", 1, "a", 0, None, 2)]
        )


def test_signed_value_counts_cancel_exactly(spark):
    rows = [(3e38, 1), (0.1, 1), (None, 1), (3e38, -1), (0.1, 1)]
    counts_df = add_tallies(
        tally_values(create_small_table(spark, rows, "x double, rows int"), [], ["x"])
    )
    assert set(to_sorted_rows(counts_df)) == {("x", 0.1, 2), ("x", None, 1)}


def test_partial_sums_are_exact_and_compact(spark):
    values = [
        *np.random.default_rng(1).uniform(-9e4, 9e4, 2000).astype(np.float32).tolist(),
        0.0,
        256.0,
        2.0**-149,
    ]
    rows = [(value, 1) for value in [*values, None]] + [
        (value, sign) for value in (3e38, np.inf) for sign in (1, -1)
    ]
    partial_sums = (
        add_tallies(
            tally_sums(create_small_table(spark, rows, "x float, rows int"), [], ["x"])
        )
        .dropna()
        .collect()
    )
    assert len(partial_sums) < 9
    assert sum(Fraction(row.value) * int(row.units) for row in partial_sums) == sum(
        map(Fraction, values)
    )


def test_repeated_rows_are_numbered_across_chunks(spark):
    counts = {"one": 1, "full": 4, "many": 11}
    repeated_df = repeat_rows(
        create_small_table(spark, counts.items(), "name string, times bigint"),
        "times",
        "copy",
        chunk=4,
    )
    expected = [
        (name, copy_index)
        for name, count in counts.items()
        for copy_index in range(count)
    ]
    assert Counter(to_sorted_rows(repeated_df, "name", "copy")) == Counter(expected)


def test_stratified_sample_is_exact_unbiased_and_deterministic(spark):
    rows = (
        [("big", value) for value in range(20_001)]
        + [("big", -1)] * 10_000
        + [(None, 1)] * 11
        + [("lone", None)]
    )
    df = create_small_table(spark, rows, "stratum string, value int")
    sample = to_sorted_rows(stratified_sample(df, ["stratum"], 10))

    assert Counter(stratum for stratum, _, _ in sample) == {
        "big": 3001,
        None: 2,
        "lone": 1,
    }
    assert sum(weight for _, _, weight in sample) == pytest.approx(len(rows))
    values = [value for stratum, value, _ in sample if stratum == "big"]
    unique_values = [value for value in values if value >= 0]
    assert len(unique_values) == len(set(unique_values))
    assert values.count(-1) == pytest.approx(1000, abs=120)
    assert np.mean(unique_values) == pytest.approx(10_000, abs=600)
    assert (
        to_sorted_rows(stratified_sample(df.repartition(5), ["stratum"], 10)) == sample
    )


def test_bootstrap_interval_matches_normal_approximation(spark):
    rng = np.random.default_rng(7)
    groups = {
        size: (rng.exponential(900, size), rng.uniform(1000, 40_000, size))
        for size in (1, 3, 300, 20_000)
    }
    groups[20_000][0][:7000], groups[20_000][1][:7000] = 5000, 10_000
    rows = [
        (size, recovered, funded)
        for size, columns in groups.items()
        for recovered, funded in zip(*columns, strict=True)
    ]
    df = create_small_table(spark, rows, "size int, recovered double, funded double")

    result_df, repartitioned_result_df = (
        ratio_interval(input_df, ["size"], "recovered", "funded", 0.95)
        for input_df in (df, df.repartition(3))
    )
    assert_tables_equal(result_df, repartitioned_result_df)
    for size, count, ratio, low, high in result_df.collect():
        recovered, funded = groups[size]
        assert (count, ratio) == (size, pytest.approx(recovered.sum() / funded.sum()))
        assert (recovered / funded).min() <= low <= high <= (recovered / funded).max()
        if size >= 300:
            std_err = np.sqrt(((recovered - ratio * funded) ** 2).sum()) / funded.sum()
            assert (low, high) == pytest.approx(
                (ratio - 1.96 * std_err, ratio + 1.96 * std_err), abs=0.6 * std_err
            )


def test_hitting_probabilities_for_finite_and_infinite_horizons(spark):
    transitions = [
        ("fine", "fine", 0.5),
        ("fine", "late", 0.25),
        ("fine", "paid", 0.25),
        ("late", "lost", 0.75),
        ("late", "ping", 0.25),
        ("ping", "pong", 1.0),
        ("pong", "ping", 1.0),
        ("stuck", "stuck", 1.0),
    ]
    states = {state for transition in transitions for state in transition[:2]}
    result_df = hitting_probabilities(
        create_small_table(
            spark,
            [(state, state == "lost") for state in states],
            "state string, is_target boolean",
        ),
        create_small_table(
            spark, transitions, "source string, destination string, share double"
        ),
        steps=2,
    )
    expected = dict.fromkeys(states, (0, 0)) | {
        "lost": (1, 1),
        "late": (0.75, 0.75),
        "fine": (0.1875, 0.375),
    }
    assert {
        row.state: (row.within, row.ever) for row in result_df.collect()
    } == expected


def test_slowly_mixing_400_state_chain_matches_linear_solve(spark):
    size = 400
    transition_matrix = np.zeros((400, 400))
    for state, p_up in enumerate(
        np.random.default_rng(2).uniform(0.0049, 0.0051, size - 2), start=1
    ):
        transition_matrix[state, state - 1 : state + 2] = 0.01 - p_up, 0.99, p_up
    transitions = [
        (int(src), int(dst), transition_matrix[src, dst])
        for src, dst in np.argwhere(transition_matrix)
    ]
    states_df = spark.range(size).selectExpr("id AS state", "id = 0 AS is_target")
    result_df = hitting_probabilities(
        states_df,
        create_small_table(
            spark, transitions, "source long, destination long, share double"
        ),
        steps=1,
    )
    expected = np.linalg.solve(np.eye(size) - transition_matrix, np.eye(size)[0])
    assert [row.ever for row in result_df.orderBy("state").collect()] == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_skewed_data_produces_no_empty_clusters(spark, distinct):
    rare_points = [(100.0, 0.0), *[(0.1, step * 1e-3) for step in range(1, 5)]]
    points_df = create_small_table(
        spark, [(0.1, 0.0)] * 500 + rare_points[: distinct - 1], "x double, y double"
    )
    centroids = fit_centroids(points_df, ["x", "y"], 4, starts=1)
    assigned_clusters = {
        row.cluster
        for row in assign_clusters(points_df, ["x", "y"], centroids).collect()
    }
    assert assigned_clusters == set(range(1, min(distinct, 4) + 1)) and len(
        centroids
    ) == len(assigned_clusters)
