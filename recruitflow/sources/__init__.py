"""Readers and writers for the stores the jobs use: Parquet tables, the message
topic, the warehouse and the document collection."""
