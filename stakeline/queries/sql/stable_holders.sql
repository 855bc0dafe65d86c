WITH merged AS (
    SELECT
        income_year,
        company_id,
        stable_key AS holder_key,
        min(holder_type) AS holder_type,
        min(holder_name) AS holder_name,
        max(country) AS country,
        min(holder_form) AS holder_form,
        sum(shares) AS shares
    FROM classify_holdings
    GROUP BY income_year, company_id, stable_key
)
SELECT
    *,
    CASE WHEN sum(shares) OVER company > 0 THEN shares / sum(shares) OVER company END AS stake,
    (row_number() OVER (company ORDER BY shares DESC NULLS LAST, holder_key NULLS LAST))::INTEGER
        AS holder_rank
FROM merged
WINDOW company AS (PARTITION BY income_year, company_id)
