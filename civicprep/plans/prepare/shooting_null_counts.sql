WITH cut AS @shooting_fields(shooting_indexed)
SELECT * FROM @null_counts(cut, 22)
