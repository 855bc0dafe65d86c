-- Every event's place in each prepared order of the event table.
WITH positioned AS (
    SELECT
        *,
        count(*) OVER () AS total_rows,
        [
            row_number() OVER (ORDER BY jobs_2026 DESC NULLS LAST, income_year, company_id),
            row_number() OVER (ORDER BY change_pct NULLS LAST, income_year, company_id),
            row_number() OVER (ORDER BY company_name NULLS LAST, income_year, company_id)
        ]::INTEGER[] AS positions
    FROM event_details
)
SELECT
    *,
    unnest(['jobs_2026', 'change_pct', 'company_name']) AS sort_order,
    unnest(positions) AS row_no
FROM positioned
