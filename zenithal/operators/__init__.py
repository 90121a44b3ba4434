"""Skew-tolerant distributed operators with no astronomy-specific logic."""
