"""Column expressions shared by the jobs: the line grammar, log-time reading,
JSON record checks and time bucketing.  All are built-in Spark expressions, so
they stay inside generated code."""
