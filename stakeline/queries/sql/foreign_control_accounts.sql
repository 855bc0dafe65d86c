WITH states AS (
    SELECT
        c.income_year, c.company_id, top_kind = 'foreign' AS is_foreign, owner_key,
        COALESCE(owner_country, '') AS country
    FROM refined_control_chain c
    LEFT JOIN top_foreign_holder o ON o.income_year = c.income_year AND o.company_id = group_top
),
opened AS (
    SELECT
        a.income_year + 1 AS income_year, a.country AS owner_country, count(*) AS opening,
        count(*) FILTER (b.company_id IS NULL) AS disappeared,
        count(*) FILTER (NOT b.is_foreign) AS released,
        count(*) FILTER (b.is_foreign AND b.country <> a.country) AS switched_out
    FROM states a
    LEFT JOIN states b ON b.company_id = a.company_id AND b.income_year = a.income_year + 1
    WHERE a.is_foreign
    GROUP BY ALL
),
closed AS (
    SELECT
        b.income_year, b.country AS owner_country, count(*) AS closing,
        count(*) FILTER (a.company_id IS NULL) AS appeared,
        count(*) FILTER (NOT a.is_foreign) AS taken_over,
        count(*) FILTER (a.is_foreign AND a.country <> b.country) AS switched_in,
        count(*) FILTER (a.is_foreign AND a.owner_key IS DISTINCT FROM b.owner_key) AS owner_changed,
        sum(employees)::BIGINT AS closing_employees
    FROM states b
    LEFT JOIN states a ON a.company_id = b.company_id AND a.income_year = b.income_year - 1
    LEFT JOIN company_employment e ON e.company_id = b.company_id
    WHERE b.is_foreign
    GROUP BY ALL
)
SELECT
    income_year,
    owner_country,
    COALESCE(opening, 0) AS opening,
    COALESCE(appeared, 0) AS appeared,
    COALESCE(taken_over, 0) AS taken_over,
    COALESCE(switched_in, 0) AS switched_in,
    COALESCE(disappeared, 0) AS disappeared,
    COALESCE(released, 0) AS released,
    COALESCE(switched_out, 0) AS switched_out,
    COALESCE(closing, 0) AS closing,
    COALESCE(owner_changed, 0) AS owner_changed,
    COALESCE(closing_employees, 0) AS closing_employees
FROM opened
FULL JOIN closed USING (income_year, owner_country)
WHERE income_year IN (2024, 2025)
