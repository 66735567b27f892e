"""Declared schemas, table readers and result sinks."""
