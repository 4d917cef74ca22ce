"""Readers: declared-schema table scans and file-store, YAML and JDBC sources."""
