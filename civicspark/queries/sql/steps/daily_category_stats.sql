SELECT index_date, is_today, borough, signal_category,
    count(*) FILTER (signal_date = latest_signal_day) AS latest_count,
    count(*) FILTER (signal_date > latest_signal_day - 7) AS count_7d,
    count(*) AS count_28d,
    count_28d / 28 AS avg_daily_28d,
    count(*) FILTER (is_open) / count_28d AS open_ratio,
    latest_count * any_value(signal_weight) AS weighted_latest_count,
    latest_count / avg_daily_28d AS spike_ratio,
    least(
        round(1.8 * weighted_latest_count + least(5 * spike_ratio, 18) + 10 * open_ratio), 50
    )::BIGINT AS category_score,
    first(COLUMNS('^(complaint_type|descriptor)$') ORDER BY signal_date DESC, unique_key DESC)
        AS "example_\1",
    first(incident_zip ORDER BY signal_date DESC, unique_key DESC) AS example_incident_zip
FROM index_days
JOIN street_signals ON signal_date BETWEEN latest_signal_day - 27 AND latest_signal_day
GROUP BY index_date, is_today, borough, signal_category
