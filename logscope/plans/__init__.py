"""Named jobs over a folder of landed tables.

Each job takes a session and the folder holding the tables (``log_lines``,
``log_messages``, ``access_records``, ``model_centroids`` as Parquet), plus its
own parameters with documented defaults, and returns the job's result as a
DataFrame.  Jobs that write (stores, outboxes, streams) put their output under a
fresh folder beneath ``spark.checkpoint.dir`` and return what they wrote.
"""
