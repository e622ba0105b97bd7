SELECT * FROM @index_shooting
