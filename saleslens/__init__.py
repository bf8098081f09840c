"""Batch and streaming analytics for sales payments stored in message topics, files and tables."""

__version__ = "0.1.0"
