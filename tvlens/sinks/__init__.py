"""Writers: lossless CSV files, stored Parquet tables and relational database tables."""

__all__ = []
