"""Job that tracks each shop user's lifecycle state from signup to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockplan.operators import states
from stockplan.operators.keyed import drop_missing
from stockplan.operators.state_machine import (
    ANY_STATE,
    SAME_STATE,
    StateMachine,
    Transition,
)
from stockplan.sources.tables import read_table

USER_LIFECYCLE = StateMachine(
    states=("new", "active", "engaged"),
    transitions=(
        Transition("signup", "new", "active"),
        Transition("click", "active", "engaged"),
        Transition("purchase", "engaged", "active", guard="value >= 10"),
        Transition("error", ANY_STATE, "new"),
        Transition("view", ANY_STATE, SAME_STATE),
    ),
)

EVENT_ORDER = ("ts", "event_id", "event_type", "value")


def track_states(
    spark: SparkSession,
    data_dir: str,
    *,
    machine: StateMachine = USER_LIFECYCLE,
    strict: bool = False,
) -> DataFrame:
    """Replay each user's events through the state machine and return the state after each event."""
    events_df = drop_missing(read_table(spark, data_dir, "events"), "ts")
    states_df = states.track_states(
        events_df, machine, "user_id", "event_type", EVENT_ORDER, strict
    )
    return states_df.select(
        "user_id",
        "step_no",
        "event_id",
        "event_type",
        "state_before",
        "state_after",
        "outcome",
    )
