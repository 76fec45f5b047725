"""Audits of constraints that the source database enforces but files do not. Each takes a dataset folder."""
