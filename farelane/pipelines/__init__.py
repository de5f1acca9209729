"""Batch jobs moving trips between files, lake, database and warehouse."""
