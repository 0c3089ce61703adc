"""Supervised modelling: binning, scorecard training, calibration and a challenger model."""
