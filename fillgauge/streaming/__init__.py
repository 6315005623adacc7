"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Rows can arrive days late and must not be dropped, so no job sets a watermark. A job's final table is
independent of batch boundaries, arrival order and restarts.
"""
