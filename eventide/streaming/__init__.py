"""Streaming building blocks: keyed-state processors, exactly-once landing, retract writers, refreshing lookups."""
