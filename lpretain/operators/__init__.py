"""DataFrame-to-DataFrame operators: decoding, staging, positions,
retention, survival analysis and data-quality checks."""
