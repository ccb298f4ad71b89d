"""DataFrame operators: cleaning rules, table cleaners, reconciliation and profiling."""
