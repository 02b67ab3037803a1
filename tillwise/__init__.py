"""Customer-value analytics on retail invoice lines."""
