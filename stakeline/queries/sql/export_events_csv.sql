WITH rounded AS (
    SELECT
        *,
        [
            IF(tenths < 0, '-', '') || (abs(tenths) // 10)
                || IF(tenths % 10 = 0, '', ',' || (abs(tenths) % 10))
            FOR tenths IN [
                floor(10 * x + 0.5)::BIGINT
                FOR x IN [jobs_2024, jobs_2025, jobs_2026, change_pct, stake_pct]
            ]
        ] AS numbers
    FROM event_details
    LEFT JOIN code_labels ON code_list = 'cause' AND code = cause
),
celled AS (
    SELECT
        income_year,
        company_id,
        [
            income_year::VARCHAR, caption, company_id, company_name, municipality,
            municipality_name, county_name, tax_zone, zone_rate, array_to_string(other_zones, ', '),
            numbers[1], numbers[2], numbers[3], numbers[4], aid::VARCHAR, owner_label,
            IF(owner_is_person, 'person', 'selskap'), country_name, owner_country, numbers[5],
            IF(depth = 0, '', group_top), IF(depth = 0, '', group_name), depth::VARCHAR
        ] AS cells
    FROM rounded
)
SELECT
    income_year,
    company_id,
    array_to_string([
        CASE
            WHEN regexp_matches(cell, '[;"\n]') THEN '"' || replace(cell, '"', '""') || '"'
            ELSE COALESCE(cell, '')
        END
        FOR cell IN cells
    ], ';') AS csv_line
FROM celled
