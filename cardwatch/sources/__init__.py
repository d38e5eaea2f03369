"""Readers for the daily feeds and the bank system."""
