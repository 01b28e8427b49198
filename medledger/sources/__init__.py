"""Readers of the landing data and of stored warehouse tables."""
