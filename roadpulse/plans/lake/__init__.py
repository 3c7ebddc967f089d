"""Maintenance of the data lake's raw and analytics zones."""
