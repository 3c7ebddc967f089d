"""DataFrame-to-DataFrame transforms that do not depend on file paths or the system clock.

Unless documented otherwise, labels are compared exactly and null is a distinct label; non-finite
measures are treated as null; and sums and means ignore nulls, returning null if no values remain.
"""
