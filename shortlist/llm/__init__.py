"""Text preparation for language-model training: filtering, deduplication, formatting, encoding."""
