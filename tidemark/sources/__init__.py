"""Readers and writers: tables, lines, topics, JDBC and file sinks."""
