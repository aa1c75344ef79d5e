"""Models trained on order and interruption history.

The predictive jobs train only on data available before a cutoff date and report the actual outcome
alongside each later prediction, so every run also serves as an out-of-time backtest.
"""
