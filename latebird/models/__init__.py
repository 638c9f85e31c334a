"""Training and scoring of tree ensembles and linear models."""
