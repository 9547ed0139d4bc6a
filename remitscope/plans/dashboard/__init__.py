"""Datasets for the compliance dashboard."""
