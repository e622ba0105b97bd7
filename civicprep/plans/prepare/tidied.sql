-- A text field as the cleaners compare it.
CASE WHEN @is_missing($1) THEN '(null)' ELSE @without_punctuation($1) END
