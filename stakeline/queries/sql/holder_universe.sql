SELECT
    income_year,
    company_id,
    holder_key,
    municipality,
    municipality[1:2] AS county,
    has_employees IS TRUE AS has_employees
FROM stable_holders
JOIN company_facts USING (company_id)
WHERE income_year IN (2024, 2025)
    AND municipality IS NOT NULL
    AND company_id NOT IN (SELECT company_id FROM public_companies)
