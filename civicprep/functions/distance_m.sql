-- Metres between two places along a great circle.
2 * 6371000 * asin(sqrt(
    pow(sin(radians($1.latitude - $2.latitude) / 2), 2)
    + cos(radians($1.latitude)) * cos(radians($2.latitude)) * pow(sin(radians($1.longitude - $2.longitude) / 2), 2)
))
