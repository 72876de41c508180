"""Structured Streaming jobs over the change feed and over facts to score.

Every job keeps its progress in a checkpoint folder, so a stop at any point
followed by a restart neither loses nor repeats input: the file sinks are
exactly-once, and the registry merge gives the same table when a micro-batch
is appended again.
"""
