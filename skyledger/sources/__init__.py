"""Readers and writers for the forecast API, raw archive, snapshots, tables and exports."""
