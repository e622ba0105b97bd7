SELECT * EXCLUDE (place), place.latitude, place.longitude FROM @each_violation
