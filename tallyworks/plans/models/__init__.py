"""Models trained on purchase data.

Forecasts use the most recent days as a holdout period, so they can be evaluated directly from the
output. With ``held_out_days=0`` they train on all data and predict future days.
"""
