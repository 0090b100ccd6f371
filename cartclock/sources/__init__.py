"""Readers and writers for export files, snapshots and stored tables."""
