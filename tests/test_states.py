"""Tests for state machines, checked against a sequential replay of each entity's events."""

import random

import pytest
from pyspark.sql import functions as F

from stockplan.operators.state_machine import StateMachine, Transition
from stockplan.operators.states import (
    compose_effects,
    compute_segment_effects,
    track_states,
)
from tests.support import sorted_rows

EVENT_SCHEMA = "entity string, time int, trigger string, amount int"
# No trigger resets this machine, so an error at a block boundary would propagate to every later state.
SWAP_TRANSITIONS = (
    Transition("swap", "a", "b", guard="amount > 5"),
    Transition("swap", "b", "a", guard="amount > 5"),
)
CYCLIC_STATE_MACHINE = StateMachine(("a", "b", "c"), SWAP_TRANSITIONS).with_cycle(
    trigger="turn"
)


def replay_events(events):
    states, step_counts = {}, {}
    for entity, time, trigger, amount in sorted(events, key=lambda event: event[:2]):
        state_before = state_after = states.get(entity, "a")
        if trigger == "turn":
            state_after = {"a": "b", "b": "c", "c": "a"}[state_before]
            outcome = "applied"
        elif trigger != "swap" or state_before == "c":
            outcome = "invalid"
        elif amount is not None and amount > 5:
            state_after = {"a": "b", "b": "a"}[state_before]
            outcome = "applied"
        else:
            outcome = "blocked"
        states[entity], step_counts[entity] = (
            state_after,
            step_counts.get(entity, 0) + 1,
        )
        yield entity, step_counts[entity], state_before, state_after, outcome


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    entities = ["hot"] * 60 + [
        f"{letter}{number}" for letter in "az" for number in range(20)
    ]
    triggers = ["turn", "turn", "swap", "swap", "other", None]
    return [
        (rng.choice(entities), time, rng.choice(triggers), rng.choice([1, 9, None]))
        for time in range(900)
    ]


def run(spark, machine, triggers, **options):
    events_df = spark.createDataFrame(
        [("e", time, trigger, time) for time, trigger in enumerate(triggers)],
        EVENT_SCHEMA,
    )
    states_df = track_states(
        events_df, machine, "entity", "trigger", ["time"], **options
    )
    return [
        state for _, state in sorted_rows(states_df.select("step_no", "state_after"))
    ]


def test_states_carry_across_blocks_and_batches(spark, many_blocks, events):
    states_df = track_states(
        spark.createDataFrame(events, EVENT_SCHEMA),
        CYCLIC_STATE_MACHINE,
        "entity",
        "trigger",
        ["time"],
    )
    assert sorted_rows(
        states_df, "entity", "step_no", "state_before", "state_after", "outcome"
    ) == list(replay_events(events))


def test_composed_segment_effects_produce_final_state(spark, many_blocks, events):
    events_df = spark.createDataFrame(events, EVENT_SCHEMA).withColumn(
        "day", F.floor(F.col("time") / 400)
    )
    effects_df = compute_segment_effects(
        events_df, CYCLIC_STATE_MACHINE, ["entity", "day"], "trigger", ["time"], "time"
    )
    composed_df = compose_effects(effects_df, ["entity"], "day")
    expected = {}
    for entity, step, _, state_after, outcome in replay_events(events):
        expected[entity] = (
            entity,
            step,
            state_after,
            expected.get(entity, [0])[-1] + (outcome == "applied"),
        )
    final_states_df = composed_df.select(
        "entity",
        "steps",
        CYCLIC_STATE_MACHINE.state_name(F.get("after", 0)),
        F.get("taken", 0),
    )
    assert sorted_rows(final_states_df) == sorted(expected.values())


def test_applies_first_transition_with_passing_guards(spark):
    transitions = (
        Transition("go", ("a", "c"), "b", guard="amount > 0", unless="amount = 3"),
        Transition("go", "*", "c"),
        Transition("wait", "*", None),
    )
    assert run(
        spark, StateMachine(("a", "b", "c"), transitions), ["go"] * 5 + ["wait"]
    ) == list("cbccbb")


def test_cycle_and_jump_transitions(spark):
    machine = StateMachine(("a", "b", "c"))
    assert run(spark, machine.with_cycle(restart_at="b"), ["next_state"] * 4) == list(
        "bcbc"
    )
    assert run(
        spark,
        machine.with_cycle(loop=False).with_jumps(),
        ["next_state"] * 3 + ["to_a"],
    ) == list("bcca")
    assert run(
        spark, machine.with_cycle(guards={"b": "time >= 3"}), ["next_state"] * 5
    ) == list("bbbca")


def test_strict_mode_fails_on_invalid_but_not_on_blocked_triggers(spark):
    assert run(spark, CYCLIC_STATE_MACHINE, ["swap", "turn"], strict=True) == ["a", "b"]
    with pytest.raises(Exception, match="Invalid trigger swap in state c"):
        run(spark, CYCLIC_STATE_MACHINE, ["turn", "turn", "swap"], strict=True)


def test_track_states_preserves_input_columns(spark):
    events_df = spark.sql(
        "SELECT 'e' AS entity, 'turn' AS trigger, 0 AS amount, 1 AS steps, 'x' AS before"
    )
    assert sorted_rows(
        track_states(events_df, CYCLIC_STATE_MACHINE, "entity", "trigger", ["steps"])
    ) == [("e", "turn", 0, 1, "x", 1, "a", "b", "applied")]


def test_state_machine_rejects_undeclared_states():
    with pytest.raises(ValueError, match="Undeclared states: z"):
        StateMachine(("a",), (Transition("go", "a", "z"),))
