"""Reusable DataFrame transforms: lookups, filters, aggregates, line numbering, sizing."""
