-- The municipalities whose zone the report does not show as 'I/Ia'.
SELECT municipality, IF(tax_zone = 'partial', 'delt', tax_zone) AS published_zone
FROM build_tax_zones
WHERE tax_zone IN ('II', 'III', 'IV', 'IVa', 'V', 'partial')
