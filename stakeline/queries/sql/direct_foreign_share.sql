SELECT
    income_year,
    company_id,
    sum(shares) AS total_shares,
    sum(shares * (by_country OR by_form)::INTEGER) / total_shares AS foreign_share,
    sum(shares * by_country::INTEGER) / total_shares AS country_share,
    sum(shares * (by_form AND NOT by_country)::INTEGER) / total_shares AS form_share,
    sum(shares * (holder_form IS NOT DISTINCT FROM 'UTLA')::INTEGER) / total_shares AS utla_share
FROM classify_holdings
GROUP BY income_year, company_id
HAVING total_shares > 0
