"""Topic operations: offsets, consumer lag, replays and audits of retained messages."""
