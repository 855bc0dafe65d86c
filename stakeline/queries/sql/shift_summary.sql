WITH listed_twice AS (
    SELECT * REPLACE (unnest([channel, 'all']) AS channel)
    FROM direct_foreign_shift
)
SELECT
    income_year,
    channel,
    count(*) FILTER (became_majority) AS new_majorities,
    count(*) FILTER (became_majority AND has_employees) AS with_employees,
    (sum(employer_units) FILTER (became_majority))::BIGINT AS employer_units,
    (sum(employees) FILTER (became_majority))::BIGINT AS employees,
    count(*) FILTER (became_any) AS first_foreign_stakes
FROM listed_twice
LEFT JOIN company_employment USING (company_id)
GROUP BY income_year, channel
