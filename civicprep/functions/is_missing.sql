-- Whether a value is null, blank or the null marker.
$1 IS NULL OR @trimmed($1) = '' OR $1 = '(null)'
