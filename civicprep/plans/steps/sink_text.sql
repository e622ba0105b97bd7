SELECT line FROM shooting_raw
