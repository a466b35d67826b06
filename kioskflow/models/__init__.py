"""Statistical models of retail demand, as alternatives to the rule-based forecast."""
