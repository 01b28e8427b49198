"""Structured Streaming versions of the incremental warehouse jobs.

Sources are file streams (a folder, or a glob for one landing file); the
stream checkpoint stores which files were read, so a restart neither skips
nor repeats input. Stateful results are kept as versioned table folders
(see ``medledger.sinks.store``) written from ``foreachBatch``; each version
is tagged with its micro-batch id, so a batch replayed after a failure is
recognised and not applied twice.
"""
