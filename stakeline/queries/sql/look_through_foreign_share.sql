-- The sum of the interest that arrives over exactly 0, 1, ..., 10 corporate holdings.
WITH RECURSIVE interest AS (
    SELECT income_year, company_id, foreign_share AS part, 0 AS levels
    FROM direct_foreign_share
    UNION ALL
    SELECT h.income_year, h.company_id, sum(i.part * h.shares / s.total_shares), i.levels + 1
    FROM interest i
    JOIN classify_holdings h ON h.income_year = i.income_year AND h.holder_id = i.company_id
    JOIN direct_foreign_share s ON s.income_year = h.income_year AND s.company_id = h.company_id
    WHERE h.holder_type = 'no_corp' AND i.part <> 0 AND i.levels < 10
    GROUP BY h.income_year, h.company_id, i.levels
)
SELECT
    income_year,
    company_id,
    sum(part) FILTER (levels = 0) AS direct_share,
    sum(part) AS look_through_share
FROM interest
GROUP BY income_year, company_id
