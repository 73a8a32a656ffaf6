"""Structured Streaming jobs.

Readings can arrive weeks late and be revised afterwards, so no job uses a watermark and late data
is never dropped. Unbounded state is kept in time-partitioned tables, and each micro-batch reads
only the partitions it affects. Results don't depend on arrival order, batch boundaries or
restarts.
"""
