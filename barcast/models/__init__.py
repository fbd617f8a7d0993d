"""Trainable forecasting models, either pooled across the market or fitted per series."""
