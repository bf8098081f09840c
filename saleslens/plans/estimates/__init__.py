"""Approximate aggregations and samples that use little memory regardless of data size."""
