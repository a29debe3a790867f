"""Supervised and unsupervised models trained on the corpus."""
