"""Models trained on the stored reports."""
