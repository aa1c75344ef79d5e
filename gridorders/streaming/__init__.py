"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Records can arrive weeks late or be dated a year ahead, and none may be dropped, so the jobs use no
watermark. State is kept in each job's stored table rather than in executor memory.
"""
