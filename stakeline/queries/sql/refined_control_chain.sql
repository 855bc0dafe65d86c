SELECT * EXCLUDE (key_variant)
FROM refined_tops
WHERE key_variant = 'first_name_dob'
