SELECT
    (SELECT count(*) FROM entity_snapshot) AS entities,
    (SELECT count(*) FROM establishment_snapshots WHERE snapshot_date = DATE '2025-12-31')
        AS establishments
