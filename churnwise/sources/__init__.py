"""Readers, declared schemas, the feed parser and committed-version tables."""
