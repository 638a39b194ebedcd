"""Evaluation and enforcement of publishing policies."""
