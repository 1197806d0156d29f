"""Declared schemas, table readers, HTTP sources and file sinks."""
