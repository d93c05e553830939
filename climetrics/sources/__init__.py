"""Readers, landing-file parsing, the catalog and sinks."""
