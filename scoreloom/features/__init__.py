"""Model features. Each block is a function from `FeatureInputs` to a DataFrame with one row per person.

Column suffixes give the lookback window before the base month: `w_1m`, `w_3m`, `w_6m`, `w_1y` and `w_2y`.
"""
