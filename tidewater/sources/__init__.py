"""Batch readers and writers. Formats are parameters, so Delta or Kafka can be used where installed."""
