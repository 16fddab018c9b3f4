"""Learn weights, matchers, blocking rules and name variants from the data instead of setting them by hand.

Pairs are aggregated in Spark into counts per distinct comparison pattern. The models need only these counts, and the
small number of patterns depends only on the rules, so fitting takes one pass regardless of the number of iterations.
"""
