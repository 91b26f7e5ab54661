"""Structured Streaming jobs: live scoring, feeds, alerts, drift and quality monitors."""
