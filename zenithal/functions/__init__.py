"""What is computed per row: SQL formulas, and a few Arrow helpers for what SQL cannot say."""
