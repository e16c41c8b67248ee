"""Incremental jobs: Structured Streaming queries whose micro-batches keep stored tables current.

Progress (source offsets, operator state) lives in a checkpoint folder, so a stopped job
resumes where it left off; stored tables are written through ``BatchStore``, which makes a
replayed micro-batch a no-op.
"""
