"""Result storage and idempotent writes."""
