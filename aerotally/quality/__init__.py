"""Data quality jobs that profile, audit, reconcile and repair the published values and place code lists."""
