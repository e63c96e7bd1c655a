"""Raw schemas, readers, sinks and atomic publishing."""

from leadline.sources.schemas import CONVERSION_SOURCE_COLUMNS, CONVERSIONS_SCHEMA, FEED_FILES_SCHEMA, LEAD_SOURCE_COLUMNS, LEADS_SCHEMA
from leadline.sources.raw import csv_scan, read_conversions, read_feed_files, read_leads, read_table
from leadline.sources.sinks import layer_view, persist_table, table_sink

__all__ = [
    "CONVERSION_SOURCE_COLUMNS", "CONVERSIONS_SCHEMA", "FEED_FILES_SCHEMA", "LEAD_SOURCE_COLUMNS", "LEADS_SCHEMA",
    "csv_scan", "read_conversions", "read_feed_files", "read_leads", "read_table",
    "layer_view", "persist_table", "table_sink",
]
