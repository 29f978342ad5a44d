SELECT row_number() OVER (ORDER BY count(*) DESC, borough) AS rank, borough, count(*) AS complaints
FROM request_fact GROUP BY borough QUALIFY rank <= 20
