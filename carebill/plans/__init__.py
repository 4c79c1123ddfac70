"""Idempotent jobs that run against a store. Each publishes one version."""
