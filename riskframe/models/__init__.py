"""Training, saving and loading of default-prediction models with MLlib."""
