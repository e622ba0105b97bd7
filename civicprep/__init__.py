"""Repair, profile, clean and analyse a city's housing-violation and shooting exports with Spark."""

__version__ = "0.1.0"
