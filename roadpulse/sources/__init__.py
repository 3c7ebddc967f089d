"""Where data comes from and goes to: input tables, the topic, the raw zone, published tables."""
