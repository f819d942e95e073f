"""DuckDB reference query for the final output of the entity state stream."""

from stockplan.plans.lifecycle_sql import LIFECYCLE_STEPS

STREAM_ENTITY_STATES = f"""
SELECT user_id, arg_max(state_after, step_no) AS final_state, count(*) FILTER (outcome = 'applied') AS applied_count,
       count(*) FILTER (outcome <> 'applied') AS ignored_count, max(ts) AS last_ts
FROM ({LIFECYCLE_STEPS}) GROUP BY user_id
"""
