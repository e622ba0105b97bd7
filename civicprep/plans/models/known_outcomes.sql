-- The rows that get a death probability.
SELECT incident_key, murder_code, incident_key % 5 = 0 AS held_out FROM @each_victim
