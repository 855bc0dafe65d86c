-- The cohort's located, positive headcounts with their zones.
SELECT h.*, COALESCE(tax_zone, 'I/Ia') AS work_zone
FROM employment_history h
LEFT JOIN municipality_dimension USING (municipality)
WHERE municipality <> '' AND employees > 0
