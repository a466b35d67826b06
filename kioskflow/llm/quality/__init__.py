"""Text quality classification."""
