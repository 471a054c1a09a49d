"""Jobs that test whether data-center load is associated with higher residential prices.

MW is constant per area, so within-area variation in exposure comes only from sales. The coefficient
therefore measures an association, not a causal effect.
"""
