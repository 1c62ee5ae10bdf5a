"""Batch jobs: each reads input directories, writes an output directory and returns a summary."""
