"""Readers for the inputs the jobs consume, each with a declared schema (never inferred)."""
