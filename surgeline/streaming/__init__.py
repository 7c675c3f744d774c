"""Long-running jobs of the pipeline as Structured Streaming queries."""
