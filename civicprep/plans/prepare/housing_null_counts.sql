WITH cut AS @housing_fields(housing_indexed)
SELECT * FROM @null_counts(cut, 42)
