SELECT complaint_id, complaint_date, borough, law_category, offense_description,
    latitude, longitude, offense_family,
    'https://data.example/' || if(source_dataset = 'ytd', 'ytd', 'historic') || '.json?cmplnt_num='
        || array_to_string([
            if(contains('!*''()', c), c, url_encode(c)) FOR c IN string_split(complaint_id, '')
        ], '') AS record_url,
    'https://www.google.com/maps/search/?api=1&query=' || latitude || ',' || longitude AS map_url
FROM map_points WHERE complaint_date = (SELECT max(complaint_date) FROM incident_fact)
