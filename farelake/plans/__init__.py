"""Whole jobs built from sources and operators: load, profile, analytics, views."""
