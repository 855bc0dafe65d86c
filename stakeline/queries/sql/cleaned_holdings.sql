-- The shareholder register, typed.
SELECT
    income_year,
    company_id,
    NULLIF(trim(holder_id, ' ' || chr(160)), '') AS holder_id,
    NULLIF(holder_name, '') AS holder_name,
    NULLIF(upper(trim(country, ' ' || chr(160))), '') AS country,
    CASE
        WHEN regexp_full_match(shares, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(shares AS DOUBLE))
            THEN TRY_CAST(shares AS DOUBLE)
    END AS shares
FROM holdings
