"""Structured Streaming jobs that update their outputs as files arrive in an inbox folder.

Each ``start_*`` function stores its checkpoint and tables under one ``output`` folder. When restarted
with the same folders, it resumes from the checkpoint without losing or duplicating data. No job uses
a watermark, because late rows must never be dropped.
"""
