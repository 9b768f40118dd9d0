"""Analyses of the JSON Lines logs written by report runs."""
