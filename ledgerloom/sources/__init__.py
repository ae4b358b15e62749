"""Readers and writers: input tables, report and entity scans, Parquet/CSV sinks."""
