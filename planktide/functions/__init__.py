"""Column-level helpers: name cleaning, clock conversion and geography."""
