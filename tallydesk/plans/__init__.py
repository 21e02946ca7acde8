"""Batch jobs.

A job takes input paths and an output folder, writes datasets with fixed names inside that folder
and returns its summary metrics as a dict. A rerun overwrites only those datasets.
"""
