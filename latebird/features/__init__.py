"""Flight features as DataFrame transformations, shared by training and scoring."""
