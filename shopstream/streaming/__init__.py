"""Running Structured Streaming queries: replaying history, per-batch sinks, final results."""
