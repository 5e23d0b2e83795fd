"""Small statistical models fitted with aggregations.

All sums across rows use integers or decimals, so results are deterministic regardless of how the
data is partitioned.
"""
