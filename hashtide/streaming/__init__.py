"""Structured Streaming jobs: the reports as continuous, checkpointed queries.

Each job reads a stream with a declared schema, applies the same operators as the batch
reports, and writes through ``foreachBatch`` into a folder per micro-batch id, overwriting
that folder on a retry, so a restart from the checkpoint neither loses nor repeats rows.
"""
