"""Structured Streaming jobs over folders that keep receiving line files.

A landing folder holds Parquet files with the line-table columns (``file_path``,
``file_mtime``, ``line_offset``, ``line``), possibly in ``key=value`` subfolders; new
files are picked up in modification-time order.  Every job keeps its progress and
state in a checkpoint folder, runs until the files present are drained
(``availableNow``) and can be restarted from the checkpoint at any time.
"""
