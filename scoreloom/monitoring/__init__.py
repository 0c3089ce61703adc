"""Monitoring reports for source data, features, scores and the loan book."""
