"""DataFrame operators of the panel pipeline."""
