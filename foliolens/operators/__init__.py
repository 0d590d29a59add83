"""The analytics as DataFrame functions, one module per area: staging, cashflows, trades, performance, positions, quality, reshape and run history."""
