"""Readers: tables, landed files, message-log records and table replay."""
