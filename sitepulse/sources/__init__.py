"""Readers for the landed topic tables and for live topics."""
