"""Loads that keep stored tables in sync with the payment topic. Every load is idempotent."""
