SELECT code AS county, caption AS county_name
FROM code_labels
WHERE code_list = 'county'
