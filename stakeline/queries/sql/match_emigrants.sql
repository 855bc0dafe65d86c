SELECT DISTINCT ON (o.income_year, o.company_id)
    o.income_year,
    o.company_id,
    o.owner_key,
    o.owner_stake,
    o.owner_country,
    h.holder_key AS mover_key,
    h.stake AS mover_stake,
    h.country AS mover_country
FROM top_foreign_holder o
JOIN stable_holders h
    ON h.company_id = o.company_id
    AND h.income_year + 1 = o.income_year
    AND upper(regexp_extract(h.holder_name, '[^ ]+')) = upper(regexp_extract(o.owner_name, '[^ ]+'))
WHERE h.holder_type = 'no_person'
    AND abs(h.stake - o.owner_stake) <= 0.005
    AND (NOT o.owner_is_person OR h.holder_key[-4:] = o.owner_key[-4:])
ORDER BY abs(h.stake - o.owner_stake), h.holder_key
