WITH RECURSIVE unique_rows AS (
    SELECT income_year, company_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM holdings)
    GROUP BY income_year, company_id
),
checked AS (
    SELECT
        income_year,
        company_id,
        count(*) AS filing_rows,
        count(*) FILTER (shares IS NULL OR shares < 0) AS bad_shares,
        count(*) - count(stable_key) AS unidentified,
        count(*) - distinct_rows AS repeats,
        bad_shares + unidentified + repeats > 0 OR (sum(shares) > 0) IS NOT TRUE AS is_faulty
    FROM classify_holdings
    JOIN unique_rows USING (income_year, company_id)
    GROUP BY income_year, company_id, distinct_rows
),
visits AS (
    SELECT income_year, company_id, company_id AS visited, 0 AS step, depth
    FROM refined_control_chain
    UNION ALL
    SELECT v.income_year, v.company_id, c.own_top_key, step + 1, v.depth
    FROM visits v
    JOIN refined_control_chain c ON c.income_year = v.income_year AND c.company_id = visited
    WHERE step < v.depth
),
faults AS (
    SELECT
        v.income_year,
        v.company_id,
        count(*) FILTER (is_faulty)::INTEGER AS chain_faults,
        arg_min(visited, step) FILTER (is_faulty) AS nearest_fault
    FROM visits v
    LEFT JOIN checked c ON c.income_year = v.income_year AND c.company_id = visited
    GROUP BY v.income_year, v.company_id
)
SELECT
    c.*,
    f.chain_faults,
    f.nearest_fault,
    CASE WHEN p.cause IS NOT NULL THEN f.chain_faults + COALESCE(earlier.chain_faults, 0) > 0 END
        AS event_in_doubt
FROM checked c
JOIN faults f USING (income_year, company_id)
LEFT JOIN passages p USING (income_year, company_id)
LEFT JOIN faults earlier
    ON earlier.income_year = c.income_year - 1 AND earlier.company_id = c.company_id
