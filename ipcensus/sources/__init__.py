"""Data sources: directory trees of CSV logs, the record feed and Parquet tables."""
