"""Preparation of training text: duplicates, languages, toxicity, secrets, personal data,
benchmark leaks, sharding and packing. Nothing outside this subpackage imports it."""
