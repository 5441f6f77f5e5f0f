"""Readers: event tables, text files, delimited logs and message topics."""
