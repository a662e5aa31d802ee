"""Structured Streaming jobs: checkpointed, restartable forms of the batch jobs."""
