"""logscope: access-log health analytics on Apache Spark.

Raw access-log lines and topic messages become typed request records; malformed
input is quarantined with a reason; requests are flagged as anomalous by size and
response-time limits or by their distance from learned clusters; anomalies become
stored documents and e-mail alerts; and traffic, load and capacity reports are
computed from the records, in batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
