"""Writers for the outputs of the jobs: the anomaly store, the alert outbox,
bulk-index files, message folders and quarantine tables.

Every writer that may see the same batch twice (a restart, a replayed
micro-batch) replaces its own output instead of appending a copy: outputs are
partitioned by batch and written with dynamic partition overwrite, or merged by
key.
"""
