"""Reusable column expressions, with no joins or shuffles."""
