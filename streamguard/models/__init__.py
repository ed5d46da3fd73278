"""Models trained on the feeds: abuse risk, attention weights, forecasts, segments and recommendations."""
