"""Readers of the landing zone and readers/writers of lake tables."""
