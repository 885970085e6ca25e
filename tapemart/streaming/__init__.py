"""Structured Streaming jobs over the live feeds.

Each job's ``run`` takes streaming DataFrames, processes all available data and stops. The checkpoint
is stored alongside the job's tables, so the next run resumes from it. Records can arrive years late
and must not be dropped, so there are no watermarks; each job instead keeps its state compact.
"""
