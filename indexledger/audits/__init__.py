"""Audits for silent data loss, duplication and corruption during collection, joins and uploads."""
