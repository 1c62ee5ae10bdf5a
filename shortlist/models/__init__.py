"""The retrieval and ranking models, both represented and persisted as tables."""
