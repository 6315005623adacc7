"""Market context for transaction cost analysis: bars, spreads, volatility and peer groups, using only quote data."""
