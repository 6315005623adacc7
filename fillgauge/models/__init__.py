"""ML models for expected slippage, mid-price moves, spread forecasts, tiers, regimes and anomalous fills."""
