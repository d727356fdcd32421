"""Incremental jobs on Structured Streaming: feed ingest, keyword alerts and daily topic counts.

Each job reads its input as a file stream and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off, and a
replayed batch adds nothing.
"""
