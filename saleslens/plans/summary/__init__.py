"""Per-country sales summary of the payment topic, with its three sinks and reliability checks."""
