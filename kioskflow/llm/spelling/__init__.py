"""Detection of spelling variants of the same word."""
