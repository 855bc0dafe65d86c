WITH best_ranks AS (
    SELECT income_year, company_id, min(holder_rank) AS holder_rank
    FROM stable_holders
    WHERE holder_type = 'foreign'
    GROUP BY income_year, company_id
),
year_before (income_year, company_id, holder_key, prior_stake, prior_type) AS (
    SELECT income_year + 1, company_id, holder_key, stake, holder_type
    FROM stable_holders
)
SELECT
    income_year,
    company_id,
    holder_key AS owner_key,
    holder_name AS owner_name,
    country AS owner_country,
    stake AS owner_stake,
    starts_with(holder_key, 'P|') AS owner_is_person,
    prior_stake,
    prior_type
FROM stable_holders
JOIN best_ranks USING (income_year, company_id, holder_rank)
LEFT JOIN year_before USING (income_year, company_id, holder_key)
