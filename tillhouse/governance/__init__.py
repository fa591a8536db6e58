"""Anomaly rules, name masking and audits."""
