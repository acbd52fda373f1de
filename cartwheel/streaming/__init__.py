"""Structured Streaming versions of the incremental jobs.

Raw exports arrive as files in a folder.  Each job reads them with
``readStream`` and the declared schema, keeps its progress and state in a
checkpoint folder (so a restart resumes without losing or double counting
rows), and writes its results to a table.  Run with ``trigger(availableNow)``
they process everything present and stop, which is how the tests drive them.
"""
