"""Structured Streaming jobs.

Each job processes all available files, stops and returns its persisted result. When rerun with the
same ``out_dir``, it resumes from its checkpoint. Rows are never dropped for arriving late.
"""
