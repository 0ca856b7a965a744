"""Extract source data into staging and read its current state."""
