"""Streaming jobs that update tables as feed files arrive, and replays that run them on stored feeds."""
