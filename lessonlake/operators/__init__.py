"""Reusable DataFrame operators: broadcast decisions, skew-aware joins, range lookup,
slowly changing history and table writes."""
