"""Business reports and cleaning steps as ``DataFrame -> DataFrame`` functions."""
