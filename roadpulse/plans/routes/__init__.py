"""Queries that trace traffic across the road graph."""
