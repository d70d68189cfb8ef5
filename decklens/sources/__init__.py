"""Readers turning raw tables and uploaded files into decks, replays and catalogs."""
