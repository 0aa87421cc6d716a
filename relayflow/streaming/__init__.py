"""Structured Streaming versions of the stateful jobs.

Sources are file streams with the fixed schemas; state is checkpointed under
the query's ``checkpointLocation``, so a stopped query resumes where it left
off without losing or repeating rows.
"""
