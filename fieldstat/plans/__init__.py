"""Query plans: silver, gold, marts, checks, indicators, reports, rules, fieldwork."""
