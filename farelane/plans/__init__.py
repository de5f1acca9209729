"""The questions asked of the trip tables, one function per query."""
