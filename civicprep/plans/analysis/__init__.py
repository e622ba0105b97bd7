"""Analyses comparing housing conditions with shootings by area, street, grid cell and month."""
