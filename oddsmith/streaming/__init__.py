"""Streaming monitors that incrementally update stored tables.

Results are independent of micro-batch boundaries and, except for heartbeat timeout detection, of
arrival order. Monitors resume from their checkpoints without losing or duplicating rows.
"""
