"""DuckDB reference query for the lifecycle job, using a recursive CTE to replay each user's events."""

from stockplan.plans.inputs_sql import number

LIFECYCLE_STEPS = f"""
WITH RECURSIVE numbered AS (
    SELECT user_id, event_id, event_type, ts, {number("value")} AS amount,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS LAST, amount NULLS LAST)
               AS step_no
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
walk AS (
    SELECT DISTINCT user_id, 0::BIGINT AS step_no, 'new' AS state_before, NULL::VARCHAR AS target FROM numbered
    UNION ALL
    SELECT walk.user_id, numbered.step_no, coalesce(target, state_before) AS state,
           CASE WHEN event_type = 'signup' AND state = 'new' THEN 'active'
                WHEN event_type = 'click' AND state = 'active' THEN 'engaged'
                WHEN event_type = 'purchase' AND state = 'engaged' AND amount >= 10 THEN 'active'
                WHEN event_type = 'error' THEN 'new'
                WHEN event_type = 'view' THEN state END
    FROM walk JOIN numbered ON numbered.user_id = walk.user_id AND numbered.step_no = walk.step_no + 1)
SELECT user_id, step_no, event_id, event_type, state_before, coalesce(target, state_before) AS state_after,
       CASE WHEN target IS NOT NULL THEN 'applied'
            WHEN event_type = 'purchase' AND state_before = 'engaged' THEN 'blocked' ELSE 'invalid' END AS outcome, ts
FROM walk JOIN numbered USING (user_id, step_no)
"""

TRACK_STATES = f"SELECT * EXCLUDE ts FROM ({LIFECYCLE_STEPS})"
