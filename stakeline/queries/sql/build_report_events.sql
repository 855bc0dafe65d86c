WITH named AS (SELECT * FROM company_facts LEFT JOIN titled_names USING (written))
SELECT
    p.income_year,
    p.company_id,
    COALESCE(own.titled, '') AS company_name,
    p.cause,
    COALESCE(own.municipality, '') AS municipality,
    COALESCE(k.county, '') AS county,
    COALESCE(own.has_employees, p.has_employees, FALSE) AS has_employees,
    own.employees,
    round_even(a.aid, 0)::BIGINT AS aid,
    l.owner_label,
    p.owner_is_person,
    COALESCE(p.owner_country, '') AS owner_country,
    floor(1000 * p.owner_stake + 0.5) / 10 AS stake_pct,
    p.group_top,
    COALESCE(head.titled, '') AS group_name,
    p.depth
FROM passages p
JOIN owner_labels l ON l.income_year = p.income_year AND l.company_id = p.group_top
LEFT JOIN named own ON own.company_id = p.company_id
LEFT JOIN named head ON head.company_id = p.group_top
LEFT JOIN aid_by_recipient a ON a.company_id = p.company_id
LEFT JOIN known_counties k ON k.county = own.municipality[1:2]
