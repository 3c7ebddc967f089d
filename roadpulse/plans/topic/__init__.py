"""Publishing to and consuming from the message topic."""
