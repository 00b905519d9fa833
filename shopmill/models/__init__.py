"""Models for catalogue imputation, buyer behaviour and demand forecasting."""
