"""Publish payments to topics and export them as sorted files."""
