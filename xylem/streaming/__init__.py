"""Structured Streaming jobs: continuous workbook and measurement intake."""
