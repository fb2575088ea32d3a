"""Whole jobs built from the operators: the store and its writes, ingestion entries
with retry and replay, reports and checks, approximate monitors, table maintenance and
the relational-table loader."""
