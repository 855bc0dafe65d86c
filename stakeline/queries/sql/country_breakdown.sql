WITH measured AS (
    SELECT
        owner_country,
        cause,
        min(country_name) AS country_name,
        [
            count(*),
            count(DISTINCT (owner_label, owner_country)),
            sum(jobs_2026),
            COALESCE(sum(aid), 0)
        ]::DOUBLE[] AS figures
    FROM event_details
    GROUP BY ROLLUP (owner_country, cause)
),
per_metric AS (
    SELECT
        *,
        unnest(['companies', 'owners', 'jobs', 'aid']) AS metric,
        unnest(figures) AS metric_value,
        (SELECT [IF(x = 0, 1, x) FOR x IN figures] FROM measured WHERE owner_country IS NULL)
            AS totals
    FROM measured
    WHERE owner_country IS NOT NULL
),
by_cause AS (
    SELECT
        metric,
        owner_country,
        sum(IF(cause = 'sale', metric_value, 0)) AS sale_value,
        sum(IF(cause = 'move', metric_value, 0)) AS move_value,
        sum(IF(cause = 'already_foreign_owner', metric_value, 0)) AS already_foreign_value
    FROM per_metric
    GROUP BY metric, owner_country
)
SELECT
    metric,
    (row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, owner_country))::INTEGER
        AS country_rank,
    owner_country,
    country_name,
    metric_value,
    figures[1] / totals[1] AS company_share,
    figures[2] / totals[2] AS owner_share,
    figures[3] / totals[3] AS job_share,
    figures[4] / totals[4] AS aid_share,
    sale_value,
    move_value,
    already_foreign_value
FROM per_metric
JOIN by_cause USING (metric, owner_country)
WHERE cause IS NULL
QUALIFY country_rank <= 10
