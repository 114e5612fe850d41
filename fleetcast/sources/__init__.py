"""Typed readers and writers: source tables, flight CSV folders, JDBC, saved outputs."""
