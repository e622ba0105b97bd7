SELECT * EXCLUDE (withdrawn, changed_at, received_at)
FROM @each_version
QUALIFY row_number() OVER (PARTITION BY violation_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    AND NOT withdrawn
