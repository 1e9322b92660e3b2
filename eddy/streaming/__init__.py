"""Structured Streaming forms of the jobs: file-stream sources, foreachBatch state tables and runners."""
