"""Where congestion occurs, how long it lasts and how far it spreads."""
