"""Readers and writers for Parquet tables, CSV directories, JDBC databases and paginated APIs."""
