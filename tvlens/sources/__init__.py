"""Readers of the service's logs and of the files the jobs exchange."""

from tvlens.sources.tables import read_table, VIEW_LOG_SCHEMA, SEARCH_LOG_SCHEMA, MODEL_REPLIES_SCHEMA
from tvlens.sources.search_folders import read_period_folders, select_periods

__all__ = [
    "read_table", "VIEW_LOG_SCHEMA", "SEARCH_LOG_SCHEMA", "MODEL_REPLIES_SCHEMA",
     "read_period_folders", "select_periods",
    
]
