"""Structured Streaming jobs that keep curated tables current.

Each job reads new input files as a stream and, per micro-batch, merges the
batch into a versioned state table (see ``sources.versioned``).  The merge
is idempotent, so a batch replayed after a failure (published but not yet
committed in the stream's progress log) leaves the same state: together
with the progress kept under the checkpoint location, a restart neither
loses nor repeats any row's effect.  No watermark is set: rows that arrive
late (an earlier ``scraped_at``) are applied like any other.
"""
