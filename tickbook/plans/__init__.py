"""End-to-end jobs: DataFrame plans over the trade tables."""
