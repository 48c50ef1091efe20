"""Readers and writers: stored tables, the message log, Kafka."""
