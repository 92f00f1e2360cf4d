"""Structured Streaming jobs that update tables, predictions and fitted state as files arrive.

No job uses a watermark, because rows may arrive years late and must still be processed. Micro-batch writes are
idempotent, so a restart causes neither data loss nor duplicates.
"""
