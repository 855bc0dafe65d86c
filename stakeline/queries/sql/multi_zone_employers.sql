SELECT
    company_id,
    head_zone,
    count(DISTINCT work_zone) AS zone_count,
    sum(employees) AS located_jobs,
    sum(IF(work_zone = head_zone, 0, employees)) AS jobs_outside,
    aid
FROM staffed_zones
JOIN (SELECT DISTINCT company_id, tax_zone AS head_zone, aid FROM event_details) USING (company_id)
WHERE report_year = 2026
GROUP BY company_id, head_zone, aid
