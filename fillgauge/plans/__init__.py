"""The execution-quality report and the transformations it shares with other jobs."""
