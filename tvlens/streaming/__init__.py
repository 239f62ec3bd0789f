"""Structured Streaming jobs over landing folders of arriving log files.

Each job reads a folder where the viewing, search or reply files land (processed oldest file
first), keeps its progress in a checkpoint location so that a stop and restart neither loses
nor repeats input, and writes to a sink: append-mode files for windowed counts that are
emitted once final, or stored tables upserted idempotently per micro-batch.
"""
