"""Evaluation of stored predictions against labels and business rules."""
