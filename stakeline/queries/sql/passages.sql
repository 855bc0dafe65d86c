-- The changes into foreign control that become events.
SELECT *
FROM control_change_causes
WHERE cause IN ('sale', 'move', 'already_foreign_owner')
