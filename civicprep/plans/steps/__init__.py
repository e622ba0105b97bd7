"""Individual steps of the preparation pipeline, each of which can be run and inspected independently."""
