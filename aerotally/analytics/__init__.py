"""Reports on routes, territories and the flight network that avoid double counting traffic."""
