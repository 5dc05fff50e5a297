"""Column expression helpers that perform no shuffles or I/O."""
