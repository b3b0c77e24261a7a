"""Schemas, readers and writers for the railway tables."""
