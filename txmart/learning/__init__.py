"""Machine learning jobs on transactions: fraud scoring, customer segmentation, recommendations and forecasting."""
