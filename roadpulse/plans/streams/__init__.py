"""Streaming tables and alerts, run until all available input is processed."""
