"""Column-level helpers and the rule compiler."""
