"""Column expressions for labels, decisions, rules, evaluation metrics and text parsing."""
