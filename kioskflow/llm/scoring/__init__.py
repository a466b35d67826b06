"""Language models for scoring how predictable a text is."""
