"""Structured Streaming jobs that incrementally update tables from a landing directory.

Late-arriving records are always accepted, so a watermark could never evict state. State is
therefore stored in the output tables instead of executor memory: each micro-batch is reduced and
then merged into, or appended to, a stored table exactly once.
"""
