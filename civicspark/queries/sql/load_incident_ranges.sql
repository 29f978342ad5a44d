-- A row survives unless a later extract's window covers it. Stored rows take turn 0.
WITH sound_pages AS (
    SELECT page_id, window_start, window_end,
        dense_rank() OVER (ORDER BY fetched_at, source_dataset, window_start, window_end) AS turn
    FROM incident_pages
    QUALIFY bool_and(json_valid(body))
        OVER (PARTITION BY fetched_at, source_dataset, window_start, window_end)
), brought AS (
    SELECT * FROM land_incident_pages JOIN sound_pages USING (page_id)
), candidates AS (
    SELECT *, 0 AS turn FROM raw_incidents
    UNION ALL SELECT * EXCLUDE (page_id, record_no, fetched_at, window_start, window_end)
    FROM brought
)
SELECT * EXCLUDE (turn) FROM candidates
ANTI JOIN (SELECT DISTINCT turn, window_start, window_end FROM brought) AS later
    ON later.turn > candidates.turn AND cmplnt_fr_dt >= window_start AND cmplnt_fr_dt < window_end
