"""Merge late-arriving, revised and withdrawn observations and analyze their impact."""
