"""Domain-independent relational operators that preserve parallelism under data skew.

A single sensor, road or zone may account for a large share of all rows. The traffic operators
delegate skew handling to this package.
"""
