"""Rule tuning tools: evaluate the rules, find missed cases and assess the impact of changes."""
