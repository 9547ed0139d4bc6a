"""Audit table maintenance: repairs, merges and the relational copy."""
