"""Durable storage, so that results and intermediate tables survive executor or job failures."""
