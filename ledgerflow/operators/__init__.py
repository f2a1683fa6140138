"""DataFrame operators: dedup, total-order numbering, positional attach, location draw."""
