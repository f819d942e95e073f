"""Incrementally maintain each shop user's state from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators import states
from stockplan.operators.keyed import drop_missing, first_row_per_key
from stockplan.operators.state_machine import StateMachine
from stockplan.plans.lifecycle import EVENT_ORDER, USER_LIFECYCLE
from stockplan.session import make_temp_path, stage
from stockplan.sinks.changes import ChangeLog
from stockplan.sinks.table import Table
from stockplan.sources.tables import SCHEMAS, stream_table
from stockplan.streaming.runner import for_each_batch

EVENT_SCHEMA = f"{SCHEMAS['events']}, day date, batch_id bigint"
DAY_SCHEMA = f"user_id bigint, day date, {states.EFFECT_SCHEMA}, last_ts timestamp_ntz, opening {states.STATE_SNAPSHOT_TYPE}"
STATE_SCHEMA = f"user_id bigint, final_state string, closing {states.STATE_SNAPSHOT_TYPE}, last_ts timestamp_ntz"


def stream_entity_states(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    machine: StateMachine = USER_LIFECYCLE,
) -> DataFrame:
    """Maintain each user's current state from events that may arrive out of order.

    Events are applied without buffering. The net effect and opening state are stored per user and day. A late
    event recomputes only its own day's effect, and the new state is propagated through later days; earlier days
    are not read. Stored effects are specific to ``machine``, so each state machine needs its own ``out_dir``.
    """
    job_dir = f"{out_dir or make_temp_path(spark, 'stream')}/lifecycle"
    events = Table(spark, f"{job_dir}/events", EVENT_SCHEMA, ["day"], rebalance=False)
    daily_log = ChangeLog(
        spark, f"{job_dir}/day_effects", DAY_SCHEMA, ["user_id", "day"], ["day"]
    )
    state_log = ChangeLog(spark, f"{job_dir}/states", STATE_SCHEMA, ["user_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = stage(batch_df.select("user_id", "day").distinct())
        prior_events = (
            events.matching(affected_keys)
            .filter(F.col("batch_id") < batch_id)
            .drop("batch_id")
        )
        events.append(batch_df.withColumn("batch_id", F.lit(batch_id)), batch_id)
        recomputed = states.compute_segment_effects(
            prior_events.unionByName(batch_df),
            machine,
            daily_log.keys,
            "event_type",
            EVENT_ORDER,
            "ts",
        )

        users = affected_keys.groupBy("user_id").agg(F.min("day").alias("since"))
        [min_day] = affected_keys.agg(F.min("day")).first()
        stale_days = (
            daily_log.read()
            .filter(F.col("day") >= min_day)
            .join(users, "user_id")
            .filter("day >= since")
        )
        # Resume from the opening state of each user's earliest stale day, falling back to the current state.
        current_states = state_log.matching(users.select("user_id")).selectExpr(
            "user_id", "NULL AS day", "closing"
        )
        initial_states = stale_days.selectExpr(
            "user_id", "day", "opening AS start"
        ).union(current_states)
        initial_states = first_row_per_key(
            initial_states, ["user_id"], [F.isnull("day"), "day"]
        ).drop("day")
        effects = recomputed.union(
            stale_days.join(affected_keys, daily_log.keys, "left_anti").select(
                recomputed.columns
            )
        )
        daily_states = stage(
            states.add_running_states(effects, initial_states, "user_id", "day")
        )
        daily_log.update(daily_states)
        state_log.update(
            daily_states.filter("is_last").withColumn(
                "final_state", machine.state_name(F.col("closing.state"))
            )
        )

    input_stream = drop_missing(
        stream_table(spark, data_dir, "events"), "user_id", "ts"
    )
    for_each_batch(
        input_stream.withColumn("day", F.to_date("ts")), process_batch, job_dir
    )
    count_exprs = (
        "closing.taken AS applied_count",
        "closing.steps - closing.taken AS ignored_count",
    )
    return state_log.read().selectExpr(
        "user_id", "final_state", *count_exprs, "last_ts"
    )
