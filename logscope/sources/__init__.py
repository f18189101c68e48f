"""Readers for the inputs of the jobs: landed tables, folders of log files and
the message topic (a broker, or a landed dump of it when offline)."""
