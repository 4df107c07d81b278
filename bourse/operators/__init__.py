"""Table-level operators: bars, indicators, datasets, ensembles, backtests."""
