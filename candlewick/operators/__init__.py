"""DataFrame operators: indicators, signals, strategy state, reports, screens and orders."""
