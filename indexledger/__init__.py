"""Spark jobs that ingest, refine, publish and analyse daily stock index compositions."""

__version__ = "0.1.0"
