"""Spark jobs for the status, station and weather feeds of a docked bicycle network."""

__version__ = "0.1.0"
