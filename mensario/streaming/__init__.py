"""Structured Streaming jobs. Each stores its checkpoint and results in its own folder.

None uses a watermark, because a month that is listed years late must still be published. Their
state is one row per month, file or mirror. Results are upserted by key, so replaying a batch
after a restart is idempotent, and results do not depend on input order or batching.
"""
