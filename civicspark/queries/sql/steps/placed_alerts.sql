WITH pieces AS (
    SELECT *, trim(unnest(string_split(route_ids, ',')), :white_space) AS piece
    FROM raw_alerts WHERE alert_id IS NOT NULL
), routes AS (
    SELECT * EXCLUDE (piece),
        if(mode = 'subway', regexp_replace(piece, '^([0-9]+)X$', '\1'), piece) AS route_id
    FROM pieces WHERE piece <> ''
), patterns (mode, pattern, borough) AS (
    VALUES
        ('subway', 'GS|[ABCDEFLMNQRSW1234567]', 'MANHATTAN'),
        ('subway', 'FS|[ABCDFGJLMNQRZ2345]', 'BROOKLYN'),
        ('subway', '[AEFGJMNRWZ7]', 'QUEENS'),
        ('subway', '[BD2456]', 'BRONX'),
        ('subway', 'SI|SIR', 'STATEN ISLAND'),
        ('bus', 'M|BM|QM|SIM', 'MANHATTAN'),
        ('bus', 'B', 'BROOKLYN'),
        ('bus', 'Q', 'QUEENS'),
        ('bus', 'BX', 'BRONX'),
        ('bus', 'S', 'STATEN ISLAND')
)
SELECT routes.*, coalesce(borough, 'NYC') AS borough_hint
FROM routes
LEFT JOIN patterns ON routes.mode = patterns.mode AND regexp_full_match(
    if(routes.mode = 'bus', regexp_extract(upper(route_id), '^[A-Z]+'), route_id), pattern)
