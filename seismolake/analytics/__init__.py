"""Feed, data lake and pipeline run reports, plus seismological event analyses."""
