"""Readers and parsers: stored tables, landed API replies, CSV, JSON and XML payloads."""
