-- The place of a latitude and a longitude text, or null outside the city.
CASE WHEN @to_number($1) BETWEEN 40.4 AND 41.0 AND @to_number($2) BETWEEN -74.3 AND -73.6
    THEN {'latitude': @to_number($1), 'longitude': @to_number($2)}
END
