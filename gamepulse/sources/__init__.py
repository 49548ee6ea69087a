"""Readers and writers: staging tables, payloads, CSV files, snapshots."""
