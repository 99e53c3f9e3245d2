"""Low-cost approximations for very large catalogues: sketches and a development sample."""
