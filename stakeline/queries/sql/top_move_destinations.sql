WITH destinations AS (
    SELECT
        income_year,
        owner_country,
        count(*) AS companies,
        count(DISTINCT group_top) AS group_tops,
        count(*) FILTER (has_employees) AS employers
    FROM control_change_causes
    WHERE cause = 'move'
    GROUP BY income_year, owner_country
)
SELECT
    (row_number() OVER (ORDER BY income_year, companies DESC, owner_country NULLS LAST))::INTEGER
        AS row_no,
    *
FROM destinations
QUALIFY row_no <= 12
