"""Reports on the health of the service, the staged data and the warehouse."""
