"""Batch jobs. Each takes an input DataFrame and publishes tables to an output directory."""
