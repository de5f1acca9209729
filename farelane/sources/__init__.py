"""Readers: Parquet tables, monthly trip files, JDBC tables and URL manifests."""
