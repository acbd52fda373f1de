"""Readers and writers: raw tables, CSV exports, the warehouse and the error log."""
