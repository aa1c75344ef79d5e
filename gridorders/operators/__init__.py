"""Skew-resistant DataFrame operators that are independent of the service order domain."""
