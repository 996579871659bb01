"""Jobs that load, repair and export the daily stores."""
