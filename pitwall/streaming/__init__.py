"""Structured Streaming jobs that follow a landing zone of deliveries."""

__all__ = [
           ]
