-- The 24 combinations of the filters.
SELECT
    *,
    unnest([FALSE, TRUE]) AS employers_only,
    CASE year_filter WHEN 'all' THEN [2024, 2025] WHEN '2024' THEN [2024] ELSE [2025] END AS years
FROM (
    SELECT year_filter, unnest(['all', 'sale', 'move', 'already_foreign_owner']) AS cause_filter
    FROM (VALUES ('all'), ('2024'), ('2025')) y (year_filter)
)
