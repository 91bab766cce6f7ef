"""User table jobs: CDC sync, history, account linking and data quality audits."""
