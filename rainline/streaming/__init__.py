"""Structured Streaming loads that keep stored tables current as replies land."""
