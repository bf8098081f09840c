"""Detect and repair data quality issues in the payment data."""
