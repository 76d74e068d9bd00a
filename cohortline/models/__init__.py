"""Statistical models. Each pre-aggregates rows into weighted groups and iterates only on those."""
