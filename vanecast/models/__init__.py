"""Training sets, fitting, promotion gates and prediction for the learned models."""
