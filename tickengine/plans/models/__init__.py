"""Models trained on bars and trades."""
