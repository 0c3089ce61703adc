"""Apply scorecards to compute points, score and bin, customer-facing reasons, and dimension ranks.

Scoring is a single projection over the feature rows. It needs no join or shuffle, and also supports streaming.
"""
