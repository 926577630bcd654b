"""Incremental jobs over arriving link events and receipt lines."""
