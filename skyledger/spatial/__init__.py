"""Spatial analyses across stations: neighbours, regions, maps and regional events."""
