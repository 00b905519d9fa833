"""Profiles and consistency checks of the raw snapshots."""
