"""KPIs over the full history of readings."""
