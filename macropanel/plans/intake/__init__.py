"""Ingestion checks: observation validation, source reconciliation and download request validation."""
