SELECT row_number() OVER (ORDER BY area_score DESC, street_signal_count_24h DESC, borough) AS rank,
    borough, area_score, street_signal_count_24h, band, top_signal_category, top_transit_route,
    top_transit_alert_type
FROM area_index JOIN area_labels USING (borough, area_score)
LEFT JOIN transit_rollup USING (borough)
QUALIFY rank <= 10
