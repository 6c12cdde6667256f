"""Data-driven attribution: Shapley values and Markov removal effects.

Spark aggregates journeys into at most 31 channel sets or 30 distinct transitions, from which
attribution is computed exactly on the driver.
"""

from math import comb

import numpy as np
from pyspark.sql import DataFrame

from spendtrace.functions.channels import CHANNEL_BITS, CHANNELS
from spendtrace.operators.journeys import channel_set_outcomes, channel_transitions
from spendtrace.session import create_literal_df

_SHAPLEY_SCHEMA = (
    "channel string, journeys bigint, conversions bigint, shapley_value double"
)
_MARKOV_SCHEMA = """
    channel string, base_probability double, removed_probability double, removal_effect double,
    attributed_conversions double
"""


def compute_shapley_attribution(touchpoints: DataFrame) -> DataFrame:
    """Compute each channel's Shapley contribution to the journey conversion rate.

    A coalition's value is the conversion rate of journeys that use only its channels.
    """
    outcomes = channel_set_outcomes(touchpoints).collect()

    def coalition_value(coalition: int) -> float:
        subset_rows = [
            row for row in outcomes if row.channel_set | coalition == coalition
        ]
        journeys = sum(row.journeys for row in subset_rows)
        return (
            sum(row.conversions for row in subset_rows) / journeys if journeys else 0.0
        )

    num_channels = len(CHANNELS)
    rows = []
    for channel, bit in CHANNEL_BITS.items():
        shapley_value = sum(
            (coalition_value(mask | bit) - coalition_value(mask))
            / (num_channels * comb(num_channels - 1, mask.bit_count()))
            for mask in range(1 << num_channels)
            if not mask & bit
        )
        channel_rows = [row for row in outcomes if row.channel_set & bit]
        journeys = sum(row.journeys for row in channel_rows)
        rows.append(
            (
                channel,
                journeys,
                sum(row.conversions for row in channel_rows),
                shapley_value,
            )
        )
    return create_literal_df(touchpoints.sparkSession, rows, _SHAPLEY_SCHEMA)


def compute_markov_attribution(sessions: DataFrame) -> DataFrame:
    """Attribute conversions by the drop in conversion probability when each channel is removed."""
    transitions = channel_transitions(sessions).collect()
    channels = sorted({row.channel for row in transitions})
    # State 0 is the journey start. Every visit to a state has exactly one outgoing transition.
    state_index = {channel: index for index, channel in enumerate([None, *channels])}
    transition_counts = np.zeros((len(state_index), len(state_index)))
    conversions = np.zeros(len(state_index))
    for row in transitions:
        transition_counts[
            state_index[row.previous_channel], state_index[row.channel]
        ] = row.moves
        conversions[state_index[row.channel]] += row.conversions
    visits = transition_counts.sum(axis=0)
    visits[0] = transition_counts[0].sum()

    if not conversions.any():
        rows = [(channel, 0.0, 0.0, None, None) for channel in channels]
        return create_literal_df(sessions.sparkSession, rows, _MARKOV_SCHEMA)

    def conversion_probability(active_states: list[int]) -> float:
        coefficients = (np.diag(visits) - transition_counts)[
            np.ix_(active_states, active_states)
        ]
        return float(np.linalg.solve(coefficients, conversions[active_states])[0])

    base_prob = conversion_probability(list(state_index.values()))
    removed_probs = {
        channel: conversion_probability(
            [s for s in state_index.values() if s != state_index[channel]]
        )
        for channel in channels
    }
    removal_effects = {
        channel: 1 - removed_probs[channel] / base_prob for channel in channels
    }
    scale = float(conversions.sum()) / sum(removal_effects.values())
    rows = [
        (c, base_prob, removed_probs[c], removal_effects[c], removal_effects[c] * scale)
        for c in channels
    ]
    return create_literal_df(sessions.sparkSession, rows, _MARKOV_SCHEMA)
