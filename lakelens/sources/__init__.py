"""Batch sources and sinks: files, JDBC databases and the session catalog."""
