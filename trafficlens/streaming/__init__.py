"""Structured Streaming versions of the ingest and report jobs.

Sources are folders where collected files arrive; every query keeps its
progress in a checkpoint folder so a restart resumes where it stopped
without losing or doubling rows.
"""
