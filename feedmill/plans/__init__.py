"""The batch jobs that move data from the service to the warehouse."""
