"""Jobs that fit models to sensor readings and apply them."""
