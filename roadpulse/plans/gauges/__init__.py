"""Dashboard panels and alerts over scraped gauges."""
