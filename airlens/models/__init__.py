"""Models trained on the gold layer. All data passes run in Spark; only model parameters leave the cluster."""
