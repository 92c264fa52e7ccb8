"""Structured Streaming jobs: ping ingest, hourly change points, daily visits,
live area presence and the keyed trip merge."""
