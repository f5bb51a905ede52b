"""Batch jobs. Each takes tables and settings, and publishes its outputs as one new version."""
