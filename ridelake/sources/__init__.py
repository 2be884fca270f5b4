"""Readers and writers: landed tables, files, snapshots and remote services."""
