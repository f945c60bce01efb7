"""Structured Streaming jobs over raw trip records arriving as files.

Every job reads the raw tables as file streams with declared schemas,
validates rows exactly as the batch cleansing does, and keeps its progress in
a checkpoint folder, so a stop and restart neither loses nor repeats rows.
"""
