"""DataFrame -> DataFrame operators, shared by batch jobs and streaming jobs."""
