"""Memory-efficient, sketch-based estimates with documented error bounds."""
