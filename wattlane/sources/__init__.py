"""Readers for the landed feeds and tables, request windows, and table sinks."""
