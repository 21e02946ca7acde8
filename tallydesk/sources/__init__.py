"""Readers and writers: raw feeds, tables, reports and shared scratch space."""
