"""Domain jobs: the warehouse loads, reports, quality battery and the risk model."""
