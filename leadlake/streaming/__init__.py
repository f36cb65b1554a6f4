"""Continuous forms of the jobs on Structured Streaming.

Each ``start_*`` function builds and starts a streaming query with its own checkpoint folder, so
a restart resumes from saved progress; each ``*_result`` function reads what the query wrote.
The ``run_*`` helpers process everything available (``availableNow``) and return the result.
"""
