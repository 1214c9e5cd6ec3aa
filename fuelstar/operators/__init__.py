"""Relational operators of the load: weighting, last-wins, upsert, constraints, ledger."""
