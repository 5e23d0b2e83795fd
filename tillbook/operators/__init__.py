"""Settlement rules, implemented as DataFrame transformations that never modify stored state."""
