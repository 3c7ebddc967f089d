"""Speed distributions and trends."""
