"""Exact reports on the creatures: summaries, rankings and match-ups."""
