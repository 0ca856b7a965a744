"""Subscriber analytics: profiles, product holdings and retention."""
