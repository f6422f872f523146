"""Readers and writers: table folders, Bronze snapshot files, catalog, CSV and JDBC."""
