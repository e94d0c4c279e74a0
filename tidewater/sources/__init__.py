"""Readers: typed tables (batch and stream), text files and watched folders,
message topics, and generated sequences."""
