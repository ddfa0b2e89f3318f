"""Models trained on trip data: tariffs, durations, tips, demand, zone types and anomalies."""
