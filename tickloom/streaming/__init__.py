"""Streaming jobs that incrementally update tables as new files arrive in a feed.

Corrections apply to bars of any age, so a watermark could never evict state. State is therefore stored in tables
rather than on the executors: each micro-batch looks up the affected rows and upserts the changes, using a label
that makes replays after a restart idempotent. Results do not depend on file order.

Every job accepts `out_dir` and the options of `runner.run_stream`. The `progress` checkpoint folder in `out_dir` is
tied to the tables next to it, so use a new `out_dir` to reprocess from scratch.
"""
