"""DataFrame -> DataFrame building blocks shared by the trip and booking jobs."""
