"""Structured Streaming versions of the audit jobs.

Sources are folders where export files arrive; every query keeps a
checkpoint so a restart neither loses nor repeats output. Row rules are
stateless and run unchanged on the stream; the duplicate-access rule is
a streaming aggregate per (user_id, system); export files are landed through the
same idempotent ledger as the batch ingest.
"""
