"""Opponent-adjusted ratings and player similarity."""
