"""Column expressions shared by the queries: time-text parsing and dataset keys."""
