"""Ingestion jobs: convert between messages and payments, and profile their arrival."""
