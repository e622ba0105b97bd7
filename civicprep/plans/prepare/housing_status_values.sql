SELECT DISTINCT lower(f[30]) AS value FROM @housing_fields(housing_indexed) WHERE len(f) >= 30
