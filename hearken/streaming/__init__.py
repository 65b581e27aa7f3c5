"""Structured Streaming jobs over the call log.

The call log is read as a stream of Parquet files landing in a folder (in
``updated_on`` order, late rows included).  Enrolments can be read as a stream
too; the other tables are static lookups.  Every job keeps its progress, and where it needs it its state, in
a checkpoint, so it can be stopped and restarted without losing or
double-counting rows.
"""
