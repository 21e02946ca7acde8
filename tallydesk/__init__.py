"""PySpark back-office analytics for a digital-asset trading desk.

The package provides column expressions (``functions``), DataFrame transformations (``operators``),
readers and writers (``sources``), batch jobs (``plans``), streaming jobs (``streaming``) and
predefined queries that run them against a directory of Parquet tables (``queries``).
"""

__version__ = "0.1.0"
