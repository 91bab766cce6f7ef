"""Scheduled jobs: provisioning, the batch layer, late-data merges and the serving view."""
