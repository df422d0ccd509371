"""Building blocks that keep partitions balanced when keys are skewed.

They contain no domain logic about SIMs or rates; the operators compose them.
"""
