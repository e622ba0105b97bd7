-- The snapshot rows and the updates, once each; a snapshot row has no update_id and no changed_at.
SELECT DISTINCT *, false AS withdrawn FROM violations
UNION ALL BY NAME
SELECT DISTINCT * REPLACE (coalesce(withdrawn, false) AS withdrawn) FROM violation_updates
