"""Run a state machine over event histories, in parallel both across and within entities.

A sequence of events is summarized as an *effect*, which maps each possible start state to an end state
(``after``) and a transition count (``taken``). Effects are composable, so each sorted block computes its
effect without knowing its start state, and the results are then composed in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockplan.operators.keyed import drop_missing
from stockplan.operators.sequence import BLOCK_COLUMN, POSITION_COLUMN, sort_into_blocks
from stockplan.operators.state_machine import BLOCKED, INVALID, StateMachine
from stockplan.session import checkpoint, register_module_by_value

register_module_by_value(__name__)

EFFECT_SCHEMA = "steps bigint, after array<int>, taken array<bigint>"
# An entity's current state index, cumulative event count and cumulative transition count.
STATE_SNAPSHOT_TYPE = "struct<state: int, steps: bigint, taken: bigint>"


def track_states(
    events: DataFrame,
    machine: StateMachine,
    key: str,
    trigger: str,
    order_by: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Add ``step_no``, ``state_before``, ``state_after`` and ``outcome`` to each event.

    The outcome is ``applied``, ``blocked`` if only a guard prevented the transition, or otherwise ``invalid``.
    With ``strict``, an invalid event fails the job. Nulls in ``order_by`` sort last; null keys are dropped.
    """
    blocks = checkpoint(
        _sort_events_with_moves(events, machine, [key], trigger, order_by)
    )
    effects = _scan_blocks(
        blocks.select(key, BLOCK_COLUMN, POSITION_COLUMN, "_moves"),
        [key],
        ends_only=True,
    )
    last_effects = effects.groupBy(BLOCK_COLUMN).agg(
        F.max_by(F.struct(key, "steps", "after"), POSITION_COLUMN).alias("tail")
    )
    start_states = _compute_block_start_states(
        last_effects.select(BLOCK_COLUMN, "tail.*"), key
    )

    source_index = F.get("before", F.zeroifnull("_entry_state"))
    target_index = F.get("_moves", source_index)
    state_before = machine.state_name(source_index)
    error_message = F.format_string(
        "Invalid trigger %s in state %s", F.col("_event")[trigger], state_before
    )
    outcome = F.when(
        target_index == INVALID, F.raise_error(error_message) if strict else "invalid"
    )
    packed = blocks.select(
        key, BLOCK_COLUMN, "_moves", F.struct(*events.columns).alias("_event")
    )
    tracked = (
        _scan_blocks(packed, [key], ends_only=False)
        .join(F.broadcast(start_states), [BLOCK_COLUMN, key], "left")
        .select(
            "_event.*",
            (F.col("steps") + F.zeroifnull("_entry_steps")).alias("step_no"),
            state_before.alias("state_before"),
            machine.state_name(
                F.when(target_index >= 0, target_index).otherwise(source_index)
            ).alias("state_after"),
            outcome.when(target_index == BLOCKED, "blocked")
            .otherwise("applied")
            .alias("outcome"),
        )
    )
    # This always-true filter forces evaluation of the outcome, so strict mode fails even if the caller drops it.
    return tracked.filter(F.length("outcome") > 0) if strict else tracked


def compute_segment_effects(
    events: DataFrame,
    machine: StateMachine,
    keys: Sequence[str],
    trigger: str,
    order_by: Sequence[str],
    timestamp_col: str,
) -> DataFrame:
    """Compute the effect and ``last_ts`` of events grouped by ``keys``, such as entity and day."""
    blocks = _sort_events_with_moves(events, machine, keys, trigger, order_by)
    blocks = blocks.select(
        *keys, BLOCK_COLUMN, "_moves", F.col(timestamp_col).alias("last_ts")
    )
    return compose_effects(
        _scan_blocks(blocks, keys, ends_only=True), keys, BLOCK_COLUMN
    )


def compose_effects(
    effects: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Compose each key's effects into one. Expects one effect per block or day, not per event."""
    compose_expr = """
        aggregate(
            slice(parts, 2, size(parts)).effect,
            parts[0].effect,
            (first, second) -> named_struct(
                'steps', first.steps + second.steps,
                'after', transform(first.after, middle -> second.after[middle]),
                'taken', zip_with(first.taken, first.after, (taken, middle) -> taken + second.taken[middle])))"""
    effect_struct = F.struct(
        order_by, F.struct("steps", "after", "taken").alias("effect")
    )
    sorted_effects = F.sort_array(F.collect_list(effect_struct))
    grouped = effects.groupBy(*keys).agg(
        sorted_effects.alias("parts"), F.max("last_ts").alias("last_ts")
    )
    return grouped.selectExpr(*keys, f"inline(array({compose_expr}))", "last_ts")


def add_running_states(
    effects: DataFrame, start_states: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Add the key's ``opening`` and ``closing`` state snapshots and an ``is_last`` flag to each effect.

    Each key begins at its ``start`` snapshot in ``start_states``, defaulting to the initial state.
    """
    snapshot = "element_at(reached, -1)"
    scan_expr = f"""
        aggregate(
            parts,
            array(coalesce(start, CAST((0, 0, 0) AS {STATE_SNAPSHOT_TYPE}))),
            (reached, part) -> concat(reached, array(CAST((
                part.after[{snapshot}.state], {snapshot}.steps + part.steps, {snapshot}.taken + part.taken[{snapshot}.state])
                AS {STATE_SNAPSHOT_TYPE}))))"""
    effect_struct = F.struct(
        order_by, *(name for name in effects.columns if name not in (key, order_by))
    )
    histories = (
        effects.groupBy(key)
        .agg(F.sort_array(F.collect_list(effect_struct)).alias("parts"))
        .join(start_states, key, "left")
    )
    rows_expr = """transform(parts, (part, n) -> struct(
                   part AS part, reached[n] AS opening, reached[n + 1] AS closing, n + 1 = size(parts) AS is_last))"""
    exploded = histories.selectExpr(key, "parts", f"{scan_expr} AS reached").selectExpr(
        key, f"inline({rows_expr})"
    )
    return exploded.select(key, "part.*", "opening", "closing", "is_last")


def _sort_events_with_moves(
    events: DataFrame,
    machine: StateMachine,
    keys: Sequence[str],
    trigger: str,
    order_by: Sequence[str],
) -> DataFrame:
    blocks = sort_into_blocks(
        drop_missing(events, *keys), [*keys, *map(F.asc_nulls_last, order_by)]
    )
    return blocks.withColumn("_moves", machine.moves(F.col(trigger)))


def _compute_block_start_states(last_effects: DataFrame, key: str) -> DataFrame:
    """Compute each block's starting state and step count for the last entity of the preceding block.

    ``last_effects`` has one row per shuffle partition, which bounds the data collected here and broadcast later.
    """
    effects_table = last_effects.toArrow().sort_by(BLOCK_COLUMN)
    states, step_counts = [], []
    entity, state, step_count = None, 0, 0
    for effect in effects_table.to_pylist()[:-1]:
        if effect[key] != entity:
            entity, state, step_count = effect[key], 0, 0
        state = effect["after"][state]
        step_count = step_count + effect["steps"]
        states.append(state)
        step_counts.append(step_count)
    start_states = {
        BLOCK_COLUMN: effects_table[BLOCK_COLUMN][1:],
        key: effects_table[key][: len(states)],
        "_entry_state": pa.array(states, pa.int32()),
        "_entry_steps": pa.array(step_counts, pa.int64()),
    }
    return last_effects.sparkSession.createDataFrame(pa.table(start_states))


def _scan_blocks(blocks: DataFrame, keys: Sequence[str], ends_only: bool) -> DataFrame:
    """Add each event's cumulative effect within its key and block, and its possible prior states as ``before``.

    With ``ends_only``, keep only the last event per key in each block.
    """
    schema = StructType(
        [*blocks.schema, *StructType.fromDDL(f"{EFFECT_SCHEMA}, before array<int>")]
    )
    return blocks.mapInArrow(
        partial(_scan_batches, keys=list(keys), ends_only=ends_only), schema
    )


def _scan_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str], ends_only: bool
) -> Iterator[pa.RecordBatch]:
    """Scan batches in order, buffering each one's last row because its key may continue in the next batch."""
    last_row = None
    for batch in filter(len, batches):
        is_same_key = last_row is not None and last_row.select(keys).equals(
            batch.slice(0, 1).select(keys)
        )
        scanned = _scan_batch(
            batch, keys, last_row.to_pylist()[0] if is_same_key else None
        )
        if not ends_only:
            yield scanned
        else:
            if last_row is not None and not is_same_key:
                yield last_row
            yield scanned.take(np.flatnonzero(scanned["steps"].to_numpy()[1:] == 1))
        last_row = scanned.slice(len(scanned) - 1)
    if ends_only and last_row is not None:
        yield last_row


def _scan_batch(
    batch: pa.RecordBatch, keys: list[str], initial_effect: dict | None
) -> pa.RecordBatch:
    """Compute cumulative effects with a segmented Hillis-Steele scan. Row 0 of the arrays holds ``initial_effect``."""
    transitions = batch["_moves"].flatten().to_numpy().reshape(len(batch), -1)
    identity = np.arange(transitions.shape[1], dtype=np.int32)
    initial_effect = initial_effect or {
        "steps": 0,
        "after": identity,
        "taken": identity * 0,
    }
    after = np.vstack(
        [initial_effect["after"], np.where(transitions >= 0, transitions, identity)]
    ).astype(np.int32)
    taken = np.vstack([initial_effect["taken"], transitions >= 0]).astype(np.int64)

    # For each row, find the index of the first row with the same key.
    key_changed = np.any(
        [pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(False) for key in keys],
        axis=0,
    )
    row_indices = np.arange(len(after))
    key_starts = np.maximum.accumulate(
        np.where(np.r_[True, False, key_changed], row_indices, 0)
    )

    # Each pass composes a row's effect with the one ``stride`` rows earlier, doubling the range it covers.
    stride = 1
    while (active_rows := np.flatnonzero(row_indices - stride >= key_starts)).size:
        intermediate_states = after[active_rows - stride]
        taken[active_rows] = taken[active_rows - stride] + np.take_along_axis(
            taken[active_rows], intermediate_states, axis=1
        )
        after[active_rows] = np.take_along_axis(
            after[active_rows], intermediate_states, axis=1
        )
        stride *= 2

    steps = (
        row_indices - key_starts + np.where(key_starts == 0, initial_effect["steps"], 1)
    )
    before = np.where((row_indices == key_starts)[1:, None], identity, after[:-1])
    offsets = pa.array(row_indices * len(identity), pa.int32())
    list_arrays = [
        pa.ListArray.from_arrays(offsets, matrix.ravel())
        for matrix in (after[1:], taken[1:], before)
    ]
    names = [*batch.schema.names, "steps", "after", "taken", "before"]
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array(steps[1:]), *list_arrays], names
    )
