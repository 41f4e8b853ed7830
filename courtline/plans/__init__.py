"""End-to-end jobs that run several stages in order, and the runner for saved SQL."""
