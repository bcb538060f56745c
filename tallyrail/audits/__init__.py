"""Audits that detect missing, duplicated, rejected or modified records across layers."""
