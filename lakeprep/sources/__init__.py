"""Listing, reading and loading files."""
