"""Datasets for exploratory charts. Functions take the denormalized sales table or the subset they need."""
