"""Readers and writers for payments, messages, predictions and job state."""
