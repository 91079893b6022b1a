"""Structured Streaming jobs over signal files arriving in a folder.

Each job reads the folder as a file stream with a fixed schema and runs
until the available input is processed (``availableNow``), resuming from
its checkpoint after a stop.  Sinks written from ``foreachBatch`` keep one
folder per micro-batch id, so a retried batch overwrites its own output and
never duplicates it; tables that are updated in place are stored as
versions (key, batch id) and read as the latest version per key.
"""
