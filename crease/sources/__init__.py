"""Declared schemas, table readers, the change feed and table sinks."""
