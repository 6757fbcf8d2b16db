"""DuckDB SQL that computes the final results of the `streams` queries in batch over the full tables."""

from sievefold.queries.scores_sql import VALIDATION_AT_DEFAULT_THRESHOLD

STREAM_THRESHOLD_METRICS = VALIDATION_AT_DEFAULT_THRESHOLD

STREAM_SURNAME_COUNTS = """
WITH listed AS (
    SELECT passenger_id, full_name FROM passengers_train
    UNION ALL
    SELECT passenger_id, full_name FROM passengers_score
),
counted AS (
    SELECT passenger_id, string_split(full_name, ',')[1] AS surname, false AS is_new FROM listed
    UNION ALL
    SELECT DISTINCT passenger_id, string_split(full_name, ',')[1], true
    FROM passenger_feed ANTI JOIN listed USING (passenger_id)
)
SELECT surname, count(*) AS n, count(*) FILTER (is_new) AS n_added
FROM counted
WHERE surname IS NOT NULL
GROUP BY surname
"""

STREAM_MISSING_PROFILE = """
WITH events AS (
    SELECT DISTINCT event_id, coalesce(recorded_at, received_at)::DATE AS event_day,
           pclass IS NULL AS pclass, full_name IS NULL AS full_name, sex IS NULL AS sex,
           NOT coalesce(isfinite(age), false) AS age, sibsp IS NULL AS sibsp, parch IS NULL AS parch,
           ticket IS NULL AS ticket, NOT coalesce(isfinite(fare), false) AS fare,
           cabin IS NULL AS cabin, embarked IS NULL AS embarked
    FROM passenger_feed
)
SELECT event_day, field, count(*) AS n_events, count(*) FILTER (is_missing) AS n_missing,
       n_missing / n_events AS missing_rate, missing_rate >= 0.5 AS is_high
FROM (UNPIVOT events ON COLUMNS(* EXCLUDE (event_id, event_day)) INTO NAME field VALUE is_missing)
GROUP BY event_day, field
"""
