"""DataFrame operators on long panels: repair, windows, joins, quality, diagnostics,
baselines, evaluation, fitted preprocessing and models."""
