"""Readers and writers: watched-folder line tables, delimited text, quote payloads."""
