-- Every award with whatever can be read of its dates and amount.
SELECT
    a.*,
    s.caption AS scheme_name,
    CASE
        WHEN regexp_full_match(award_date, ' *\d\d?\.\d\d?\.\d{4} *')
            THEN try_strptime(trim(award_date), '%d.%m.%Y')::DATE
    END AS awarded_on,
    CASE
        WHEN regexp_full_match(received_date, ' *\d\d?\.\d\d?\.\d{4} *')
            THEN try_strptime(trim(received_date), '%d.%m.%Y')::DATE
    END AS received_on,
    CASE
        WHEN regexp_full_match(amount, ' *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(translate(amount, ',', '.') AS DOUBLE))
            THEN TRY_CAST(translate(amount, ',', '.') AS DOUBLE)
    END AS amount_value
FROM aid_awards a
LEFT JOIN code_labels s ON s.code_list = 'scheme' AND s.code = a.scheme_id
