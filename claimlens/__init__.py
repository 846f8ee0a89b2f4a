"""claimlens: storage-use history for container clusters, built on Spark.

Captured watch logs of pod, persistent volume and persistent volume claim
change events are decoded, deduplicated and folded into lifecycle tables.
An as-of interval join then works out which claim every container mounted,
even when claim names are reused and streams arrive late, twice or out of
order. Reports and analytics run over those tables as ordinary DataFrames.
"""

from claimlens.plans.history import HistoryTables, build_history

__all__ = ["HistoryTables", "build_history"]
