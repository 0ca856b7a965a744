"""Analyses of individual usage records: rating, revenue assurance and network traffic."""
