"""ledgerline: ingest and audit member transaction batches on Spark.

Inbound records are validated by ordered rules, repeats within a batch are dropped
(first in payload order wins), IDs already stored are skipped, and the rest are
appended to the transactions table, while every rejected or skipped record is written
to an audit log and each batch gets a summary. Reports, checks and streaming variants
are built on the same DataFrame plans.
"""

__version__ = "0.1.0"
