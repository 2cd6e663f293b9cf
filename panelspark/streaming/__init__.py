"""Structured Streaming jobs: cube documents and cell loads processed as they arrive, restart-safe."""
