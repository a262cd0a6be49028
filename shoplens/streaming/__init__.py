"""Live jobs: checkpointed Structured Streaming queries that keep the batch tables current."""
