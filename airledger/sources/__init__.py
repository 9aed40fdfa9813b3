"""Readers for the catalogue API, its saved responses, the CSV archive and the landing tables."""
