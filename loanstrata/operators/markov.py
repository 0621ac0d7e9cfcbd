"""Hitting probabilities for a set of target states in a Markov chain."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.numbers import or_zero
from loanstrata.sources.storage import materialize


def hitting_probabilities(
    states_df: DataFrame, transitions_df: DataFrame, steps: int
) -> DataFrame:
    """Return, for each `state`, the probability of reaching a target `within` the given steps and `ever`.

    `states_df` has `state` and `is_target`. `transitions_df` has `source`, `destination` and `share` (the
    transition probability). Targets must have no outgoing transitions, and any state without them is
    absorbing. Both probabilities are exact for a chain of any size.
    """
    states_df = materialize(states_df, "states")
    transitions_df = transitions_df.select("source", "destination", "share")
    targets_df = states_df.filter("is_target").select(
        "state", F.lit(1.0).alias("chance")
    )
    n_step_df = targets_df
    for _ in range(steps):
        n_step_df = _propagate_probabilities(transitions_df, n_step_df).unionByName(
            targets_df
        )
    eventual_df = _propagate_probabilities(
        _eliminate_transient_states(transitions_df), targets_df
    ).unionByName(targets_df)
    joined_df = states_df.join(n_step_df.toDF("state", "within"), "state", "left")
    joined_df = joined_df.join(eventual_df.toDF("state", "ever"), "state", "left")
    probs = {"within": F.col("within"), "ever": F.greatest("within", "ever")}
    return joined_df.select(
        "state",
        *[
            F.least(or_zero(prob), F.lit(1.0)).alias(name)
            for name, prob in probs.items()
        ]
    )


def _propagate_probabilities(
    transitions_df: DataFrame, probs_df: DataFrame
) -> DataFrame:
    joined_df = transitions_df.join(
        probs_df.toDF("destination", "chance"), "destination"
    )
    return joined_df.groupBy(F.col("source").alias("state")).agg(
        F.expr("sum(share * chance) AS chance")
    )


def _eliminate_transient_states(transitions_df: DataFrame) -> DataFrame:
    """Bypass all non-absorbing states using state reduction (Grassmann, Taksar and Heyman, 1985).

    Each iteration eliminates non-adjacent states, lowest in-degree first. At least one state is eliminated
    per iteration, so the loop terminates regardless of the chain's mixing time.
    """
    for iteration in count():
        # Self-loops do not affect absorption probabilities.
        outgoing_df = transitions_df.filter("source != destination")
        outgoing_df = outgoing_df.groupBy("source", "destination").agg(
            F.sum("share").alias("part")
        )
        outgoing_df = outgoing_df.join(
            outgoing_df.groupBy("source").agg(F.sum("part").alias("whole")), "source"
        )
        transitions_df = materialize(
            outgoing_df.selectExpr("source", "destination", "part / whole AS share"),
            "moves",
        )

        in_degree_df = (
            transitions_df.groupBy(F.col("destination").alias("source"))
            .count()
            .join(transitions_df, "source", "left_semi")
        )
        candidates_df = in_degree_df.select(
            "source",
            F.struct("count", F.xxhash64("source", F.lit(iteration)), "source").alias(
                "rank"
            ),
        )
        if candidates_df.isEmpty():
            return transitions_df
        adjacent_df = transitions_df.join(candidates_df, "source").join(
            candidates_df.toDF("destination", "other"), "destination"
        )
        deferred_df = adjacent_df.select(
            F.greatest("rank", "other")["source"].alias("source")
        )
        next_hop_df = transitions_df.join(deferred_df, "source", "left_anti").toDF(
            "destination", "next", "next_share"
        )
        transitions_df = transitions_df.join(
            next_hop_df, "destination", "left"
        ).selectExpr(
            "source",
            "coalesce(next, destination) AS destination",
            "share * coalesce(next_share, 1) AS share",
        )
