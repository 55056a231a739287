"""Governance: profiling, the data dictionary, sensitivity, retention, and lake object audits."""
