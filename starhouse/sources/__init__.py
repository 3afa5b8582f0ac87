"""Readers and writers: raw tables, CSV exports, JDBC extracts and file layouts."""
