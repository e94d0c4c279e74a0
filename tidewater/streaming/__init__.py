"""Restartable Structured Streaming jobs; each checkpoints its progress and state
in the folder it is given."""
