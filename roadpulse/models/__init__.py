"""Transforms that fit models to historical readings.

Readings are pre-aggregated by road and hour, or by road and occupancy, so model fitting stays
cheap regardless of the number of readings.
"""
