"""Readers, writers and storage for job output."""
