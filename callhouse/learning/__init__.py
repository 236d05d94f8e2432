"""Models trained on Spark using transcript, agent and calendar data."""
