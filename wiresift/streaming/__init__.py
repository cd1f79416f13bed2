"""Streaming versions of the batch jobs that tolerate restarts and replayed micro-batches."""
