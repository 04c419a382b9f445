"""Structured Streaming jobs that keep the warehouse current as data arrives."""
