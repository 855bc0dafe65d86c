SELECT * EXCLUDE (key_variant)
FROM refined_changes
WHERE key_variant = 'first_name_dob'
