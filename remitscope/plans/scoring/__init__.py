"""Archived payment scoring and detector experiments."""
