"""Fire intensity models: county-month features, tuning, diagnostics and scoring."""
