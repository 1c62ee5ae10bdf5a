"""Shortlist: two-stage recommendations (retrieve, then re-rank) as Spark jobs."""

__version__ = "0.1.0"
