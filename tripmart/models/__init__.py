"""Models trained on published trips: fares, durations, tips, demand, zone clusters and anomalies."""
