"""The live view, computed from readings."""
