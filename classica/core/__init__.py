"""Shared building blocks: hashing, ranking, moment reductions, guards, session helpers."""
