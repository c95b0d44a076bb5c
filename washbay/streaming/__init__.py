"""Structured Streaming jobs: running profiles, de-duplication and fills with checkpointed state."""
