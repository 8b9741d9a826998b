"""Readers and writers: raw logs, IP rules, the table store, topic, JDBC."""
