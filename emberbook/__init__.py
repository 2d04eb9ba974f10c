"""Spark jobs for a fire-safety equipment register and its related messages."""

__version__ = "0.1.0"
