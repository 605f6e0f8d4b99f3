"""Structured Streaming jobs that incrementally update stored tables as input arrives.

Late data is always accepted, since a correction can arrive years after its event date. A watermark
would drop it, and without one the executors' state store would grow without bound. State therefore
lives in `MergedTable`s, where each micro-batch rewrites only the affected partitions. These tables
skip batches that are already committed, so a restart neither loses nor duplicates data.
"""
