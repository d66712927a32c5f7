"""tidemark: change-data-capture analytics on Spark.

A shop's operational tables are mirrored into append-only logs of row versions
("silver"), resolved into current state at read time, and turned into business
tables ("gold") that stay exact through updates, deletes and schema changes.
Everything is plain DataFrame code: version resolution, reconciliation and
pipeline health reports are joins, aggregates and windows that Catalyst plans.
"""

from tidemark.config import SNAPSHOT_LSN, TABLES, MAPPED_TABLES

__all__ = ["SNAPSHOT_LSN", "TABLES", "MAPPED_TABLES"]
