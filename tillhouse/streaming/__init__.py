"""Streaming ingestion that loads each landed file exactly once, for any format and schema."""
