"""Incremental loads on Structured Streaming.

Landed data arrives as files of raw lines (``path, line_no, line,
landed_at``), each holding whole source files.  The file stream source
remembers which files it has read in its checkpoint, so every landed file is
processed once.  Outputs are either the exactly-once Parquet file sink or a
``foreachBatch`` writer that replaces only the partition of its own batch id:
replaying a batch after a failure rewrites the same partition, so a restart
neither loses nor duplicates rows.
"""
