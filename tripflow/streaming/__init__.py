"""Structured Streaming jobs: checkpointed queries over topics and raw trip files."""
