-- The archived snapshots with their headcount as a number.
SELECT
    *,
    CASE
        WHEN regexp_full_match(employees, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(round(TRY_CAST(employees AS DOUBLE)) AS BIGINT)
    END AS headcount
FROM establishment_snapshots
