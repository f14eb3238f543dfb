"""Referential integrity checks, and audits of dropped rows and join fan-out."""
