"""Models for volume, chargeback risk, tolerance calibration and failure causes."""
