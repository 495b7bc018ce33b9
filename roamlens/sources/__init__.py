"""Readers and writers for date partitions, place reference data, snapshots and stored results."""
