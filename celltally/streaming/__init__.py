"""The speed layer and the real-time monitoring jobs that consume the same topic."""
