"""DataFrame operators: status vocabulary, the per-order funnel, modes and checks."""
