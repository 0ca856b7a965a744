"""Postpaid invoicing, billing audits and accounts receivable."""
