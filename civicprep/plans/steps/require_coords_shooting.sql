SELECT * EXCLUDE (line) FROM @shooting_values(shooting_indexed)
