SELECT index_date, is_today, borough,
    sum(latest_count)::BIGINT AS street_signal_count_24h,
    sum(count_7d)::BIGINT AS street_signal_count_7d,
    round(avg(spike_ratio)::DECIMAL(18, 11), 2)::DOUBLE AS avg_spike_ratio,
    round(avg(open_ratio)::DECIMAL(18, 11), 2)::DOUBLE AS open_ratio,
    least(sum(category_score), 45)::BIGINT AS street_signal_score,
    string_agg(signal_category, ',' ORDER BY category_score DESC, latest_count DESC,
        signal_category)
        AS ranked_categories
FROM daily_category_stats GROUP BY ALL
