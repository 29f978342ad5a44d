WITH classified AS (
    SELECT *, upper(trim(complaint_type, :white_space)) AS kind,
        CASE
            WHEN kind LIKE '%NOISE%' THEN ('noise', 1.35)
            WHEN kind IN ('ILLEGAL PARKING', 'BLOCKED DRIVEWAY', 'DERELICT VEHICLE')
                THEN ('parking', 1.1)
            WHEN kind LIKE '%STREET LIGHT%' OR kind LIKE '%TRAFFIC SIGNAL%'
                THEN ('lights_and_signals', 1.25)
            WHEN kind IN ('DIRTY CONDITION', 'UNSANITARY CONDITION', 'RODENT') THEN ('grime', 1.0)
            WHEN kind LIKE '%STREET CONDITION%' OR kind LIKE '%SIDEWALK%'
                THEN ('street_condition', 1.05)
            WHEN kind LIKE '%HOMELESS%' THEN ('public_space', 1.2)
        END::STRUCT(category VARCHAR, weight DOUBLE) AS signal,
        coalesce(upper(trim(borough, :white_space)), 'UNKNOWN') AS place,
        coalesce(upper(trim(status, :white_space)), 'UNKNOWN') AS state
    FROM raw_requests
), winners AS (
    SELECT DISTINCT ON (unique_key) * FROM classified
    WHERE created_date IS NOT NULL AND signal IS NOT NULL
        AND place NOT IN ('UNKNOWN', 'UNSPECIFIED', 'N/A', '(NULL)', 'NULL')
    ORDER BY ALL DESC NULLS LAST
)
SELECT
    unique_key,
    created_date::DATE AS signal_date,
    created_date AS created_ts,
    closed_date AS closed_ts,
    place AS borough,
    incident_zip,
    kind AS complaint_type,
    coalesce(upper(trim(descriptor, :white_space)), '') AS descriptor,
    state AS status,
    signal.category AS signal_category,
    signal.weight AS signal_weight,
    latitude,
    longitude,
    date_sub('hour', created_date, coalesce(closed_date, TIMESTAMP '2025-04-04 12:00:00'))
        AS age_hours,
    state NOT IN ('CLOSED', 'CANCELLED') AS is_open
FROM winners
