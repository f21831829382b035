"""Trip file readers and fault-tolerant table writers."""
