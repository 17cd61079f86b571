"""Structured Streaming versions of the climate aggregates and of checklist scoring."""
