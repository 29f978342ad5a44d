SELECT bbl, bin FROM request_fact WHERE bbl IS NOT NULL GROUP BY ALL
