"""Resumable streaming jobs that incrementally update stored tables as loads arrive."""
