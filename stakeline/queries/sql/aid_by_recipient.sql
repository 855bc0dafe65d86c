SELECT company_id, count(*) AS awards, sum(amount_value) AS aid
FROM parsed_awards
WHERE scheme_id IN ('7000000552', '7000000669')
GROUP BY company_id
