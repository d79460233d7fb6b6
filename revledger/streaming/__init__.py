"""Structured Streaming jobs: continuous ingest, running totals and live reports.

Every query keeps its progress (and aggregate state) in a checkpoint folder,
so a stopped query resumes where it left off without losing or doubling input.
"""
