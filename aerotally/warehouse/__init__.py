"""Jobs that load the star schema and update it as new releases are published."""
