"""Structured Streaming jobs that keep derived tables current as files arrive.

Each job reads its source folder as a file stream with an ``availableNow``
trigger and a checkpoint, so every run processes exactly the files that
arrived since the last committed batch, and a stopped run resumes where it
stopped.  Late rows are kept: a refreshed table always equals a batch
recomputation over everything read.
"""
