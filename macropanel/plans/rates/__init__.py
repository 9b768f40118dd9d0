"""Real interest rate analyses: spreads, savings returns, cross-entity comparisons and signals."""
