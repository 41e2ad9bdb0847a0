"""Preparing, training, saving and scoring classifiers with MLlib."""
