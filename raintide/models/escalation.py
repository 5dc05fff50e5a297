"""A Markov chain model of each station's hourly risk class transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintide.analytics.risk_reports import count_class_transitions
from raintide.config import RISK_CLASSES

HORIZON_HOURS = 24


def escalation_outlook(
    history: DataFrame, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Compute the probability of reaching the highest class, per starting class and hours ahead.

    A station's transition matrix fits in one small row, with an entry per pair of classes, and is
    iterated within that row. A class with no observed transitions out of it has probability 0.
    """
    highest_class = RISK_CLASSES[-1]
    transition_matrix = F.col("origins")

    def append_next_hour(acc: Column, _: Column) -> Column:
        prev_probs = F.element_at(acc, -1)

        def add_transition(prob: Column, transition: Column) -> Column:
            reach_prob = F.coalesce(
                F.try_element_at(prev_probs, transition["to_class"]), F.lit(0.0)
            )
            return prob + transition["share"] * F.when(
                transition["to_class"] == highest_class, 1.0
            ).otherwise(reach_prob)

        probs = F.transform_values(
            transition_matrix,
            lambda _, transitions: F.least(
                F.aggregate(transitions, F.lit(0.0), add_transition), F.lit(1.0)
            ),
        )
        return F.array_append(acc, probs)

    initial_probs = F.array(F.create_map()).cast("array<map<string,double>>")
    probs_by_hour = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon_hours)), initial_probs, append_next_hour
    )
    return (
        count_class_transitions(history)
        .filter(F.col("from_class") != highest_class)
        .groupBy("nomeestacao", "from_class")
        .agg(F.sort_array(F.collect_list(F.struct("to_class", "share"))).alias("moves"))
        .groupBy("nomeestacao")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("from_class", "moves"))).alias(
                "origins"
            )
        )
        .select(
            "nomeestacao", F.posexplode(probs_by_hour).alias("hours_ahead", "chances")
        )
        .select("*", F.explode("chances").alias("from_class", "p_alto"))
        .select("nomeestacao", "from_class", "hours_ahead", "p_alto")
    )
