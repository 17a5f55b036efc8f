"""Statistical models that are fitted to the observations and applied to them."""
