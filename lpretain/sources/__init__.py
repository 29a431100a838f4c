"""Landed inputs, bronze tables, progress markers and campaign payloads."""
