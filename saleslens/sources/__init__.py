"""Readers and writers for topics, JSON messages, delimited files and stored tables."""
