"""Jobs that build and maintain the stored trade and quote tables."""
