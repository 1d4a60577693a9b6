"""Nearest-neighbour join used for density scores and imputation. The entry point is ``join``."""
