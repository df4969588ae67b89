"""Air traffic statistics on Spark: ingest, validate, warehouse and analyse published data cubes."""

__version__ = "0.1.0"
