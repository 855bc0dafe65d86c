SELECT
    company_id,
    company_name,
    COALESCE((
        SELECT list(struct_pack(municipality, employees) ORDER BY municipality)
        FROM event_jobs_by_location l
        WHERE l.company_id = c.company_id AND municipality IS NOT NULL
    ), []) AS locations,
    COALESCE((
        SELECT list(
            struct_pack(report_year, municipality, employees)
            ORDER BY report_year, municipality NULLS LAST
        )
        FROM employment_history h
        WHERE h.company_id = c.company_id
    ), []) AS job_history
FROM (SELECT DISTINCT company_id, company_name FROM build_report_events) c
