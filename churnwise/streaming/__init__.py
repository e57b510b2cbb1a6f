"""Structured Streaming jobs over the activity log and the JSON feed.

Every job reads with a declared schema, keeps its progress in a checkpoint in
the shared folder and writes each micro-batch as one committed batch keyed by
its batch id, so a restart replays at most the unfinished batch and never
writes a batch twice.
"""
