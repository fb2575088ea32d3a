"""Inputs: the named tables with declared schemas (batch and stream reads), raw JSON
request bodies decoded into typed records, and staged rows cast from any DataFrame."""
