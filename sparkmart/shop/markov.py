"""Markov chain attribution based on each channel's removal effect on conversion probability."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sparkmart.operators.sequences import with_previous
from sparkmart.shop.attribution import VISIT_ORDER
from sparkmart.shop.traffic import session_aggregates
from sparkmart.sources.scratch import materialize

_START_STATE = "Start"
_RESULT_SCHEMA = pa.schema(
    {
        "channel_group": pa.string(),
        "sessions": pa.int64(),
        "removal_effect": pa.float64(),
        "credit_share": pa.float64(),
        "revenue_usd": pa.float64(),
    }
)


def journey_steps(sessions: DataFrame) -> DataFrame:
    """Aggregate session metrics for each transition from ``origin`` to ``channel_group``.

    A journey begins at 'Start' and ends with a converting session or the user's last session.
    The result has at most one row per pair of states, regardless of log size.
    """
    metrics = ["reached_purchase", "transactions", "revenue_usd"]
    touchpoints = materialize(
        sessions.select("user_pseudo_id", *VISIT_ORDER, "channel_group", *metrics)
    )
    next_state = F.when(F.col("reached_purchase"), _START_STATE).otherwise(
        F.col("channel_group")
    )
    return (
        with_previous(
            touchpoints, ["user_pseudo_id"], VISIT_ORDER, {"origin": next_state}
        )
        .fillna({"origin": _START_STATE})
        .groupBy("origin", "channel_group")
        .agg(*session_aggregates())
    )


def markov_attribution(sessions: DataFrame) -> DataFrame:
    """Attribute revenue to channels by their removal effect in a Markov chain of user journeys.

    A channel's removal effect is the relative drop in conversion probability when every transition
    into it ends the journey instead. Attribution metrics are null if there are no conversions.
    """
    transitions = journey_steps(sessions).collect()
    session_counts = Counter()
    for transition in transitions:
        session_counts[transition.channel_group] += transition.sessions
    if any(transition.converting_sessions for transition in transitions):
        effects = _removal_effects(transitions)
        shares = {
            name: effect / sum(effects.values()) for name, effect in effects.items()
        }
        revenue = sum(transition.revenue_usd for transition in transitions)
        credit = {
            name: (effects[name], shares[name], shares[name] * revenue)
            for name in session_counts
        }
    else:
        credit = dict.fromkeys(session_counts, (None, None, None))
    rows = [
        (name, count, *credit[name]) for name, count in sorted(session_counts.items())
    ]
    table = pa.Table.from_pylist(
        [dict(zip(_RESULT_SCHEMA.names, row)) for row in rows], _RESULT_SCHEMA
    )
    return sessions.sparkSession.createDataFrame(table)


def _removal_effects(transitions: list[Row]) -> dict[str, float]:
    """Compute exact removal effects by solving the absorbing chain with and without each channel."""
    states = [
        _START_STATE,
        *sorted({transition.channel_group for transition in transitions}),
    ]
    counts = np.zeros((len(states), len(states)))
    conversions = np.zeros(len(states))
    for transition in transitions:
        target = states.index(transition.channel_group)
        counts[states.index(transition.origin), target] = transition.sessions
        conversions[target] += transition.converting_sessions
    # A channel's outflow equals its inflow; any remaining transitions go to the drop-off state.
    outflow = counts.sum(axis=0)
    outflow[0] = counts[0].sum()

    def conversion_probability(removed_channel: str | None) -> float:
        state_mask = np.array([state != removed_channel for state in states])
        return float(
            np.linalg.solve(np.diag(outflow) - counts * state_mask, conversions)[0]
        )

    return {
        name: 1 - conversion_probability(name) / conversion_probability(None)
        for name in states[1:]
    }
