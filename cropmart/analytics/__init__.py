"""Analytics beyond the dashboards: weather impact on yield, market analysis and statistical models."""
