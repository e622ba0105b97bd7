WITH cut AS @housing_fields(housing_indexed)
SELECT * FROM @date_range(cut, f[18])
