"""Reusable DataFrame operators: extremes, top-k, profiles, checks, graph walks."""
