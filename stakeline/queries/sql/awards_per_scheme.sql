SELECT scheme_id, scheme_name, count(*) AS awards
FROM parsed_awards
WHERE scheme_name IS NOT NULL
GROUP BY scheme_id, scheme_name
