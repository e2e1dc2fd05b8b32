"""Readers and writers for the landing zone, the dimensions and the silver tables."""
