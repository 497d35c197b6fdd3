"""Run a finite state machine over each key's steps without sending a whole key to one task.

Each step is a transition map from source state to target state. Transition maps compose, so a
block of steps can be reduced to a single step. Long histories are reduced recursively until each
key fits in one block; each block's entry state is then propagated back down to its steps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    inline,
    map_zip_with,
    struct,
    try_element_at,
)

from subtally.functions.columns import alias_columns, truncating_div
from subtally.operators.joins import skew_safe_join
from subtally.operators.ordered import OrderedGroups, RunningSum
from subtally.session import checkpoint

BLOCK_STEPS = 64


def run_state_machine(steps: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Replace the ``initial`` and ``moves`` columns with ``state_before`` and ``state_after``.

    ``initial`` is the key's non-null starting state and must be the same in all its rows. ``moves``
    is the step's non-null transition map; states missing from the map are left unchanged.
    """
    numbered_df = (
        OrderedGroups.of(steps, [key], order_by).scan(_number=RunningSum(1)).rows
    )
    states_df = _with_state_before(numbered_df, key)
    state_after = _apply_transition(col("state_before"), col("moves"))
    return states_df.withColumn("state_after", state_after).drop(
        "_number", "initial", "moves"
    )


def _with_state_before(steps: DataFrame, key: str) -> DataFrame:
    """Add ``state_before`` to each step. ``_number`` must be the 1-based row number per key."""
    step_cols = [name for name in steps.columns if name not in (key, "initial")]
    block_number = truncating_div(col("_number") - 1, BLOCK_STEPS) + 1
    sorted_steps = array_sort(
        collect_list(struct(*step_cols)),
        lambda a, b: (a["_number"] - b["_number"]).cast("int"),
    )
    blocks_df = checkpoint(
        steps.groupBy(key, "initial", block_number.alias("_block")).agg(
            sorted_steps.alias("_steps")
        )
    )
    states = aggregate(
        "_steps.moves",
        array("_entry"),
        lambda acc, moves: array_append(
            acc, _apply_transition(element_at(acc, -1), moves)
        ),
    )
    return (
        _with_entry_state(blocks_df, key)
        .withColumn("_states", states)
        .select(key, "initial", inline(arrays_zip("_steps", "_states")))
        .where(col("_steps").isNotNull())
        .select(key, "initial", "_steps.*", col("_states").alias("state_before"))
    )


def _with_entry_state(blocks_df: DataFrame, key: str) -> DataFrame:
    """Add ``_entry``, the state at the start of each block."""
    multi_block_keys_df = blocks_df.where(col("_block") == 2).select(key)
    if multi_block_keys_df.isEmpty():
        return blocks_df.withColumn("_entry", col("initial"))
    transitions = col("_steps.moves")
    block_transition = aggregate(
        F.slice(transitions, 2, BLOCK_STEPS), transitions[0], _compose_transitions
    )
    block_steps_df = skew_safe_join(
        blocks_df, multi_block_keys_df, key, "left_semi"
    ).select(key, "initial", *alias_columns(_number="_block", moves=block_transition))
    entry_states_df = _with_state_before(block_steps_df, key).select(
        key, *alias_columns(_block="_number", _entry="state_before")
    )
    joined_df = blocks_df.join(entry_states_df, [key, "_block"], "left")
    return joined_df.withColumn("_entry", coalesce("_entry", "initial"))


def _apply_transition(state: Column, moves: Column) -> Column:
    return coalesce(try_element_at(moves, state), state)


def _compose_transitions(first: Column, second: Column) -> Column:
    return map_zip_with(
        first,
        second,
        lambda _, first_target, second_target: coalesce(
            _apply_transition(first_target, second), second_target
        ),
    )
