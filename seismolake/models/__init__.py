"""Statistical models of the events. Each is fitted on Spark and can be saved for later use."""
