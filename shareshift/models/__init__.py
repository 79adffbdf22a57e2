"""Model fitting, forecasting and search over county election results."""
