SELECT income_year, direct_status, count(*) AS companies
FROM basic_control_status
GROUP BY income_year, direct_status
