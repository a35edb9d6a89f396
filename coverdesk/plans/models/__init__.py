"""Ranking, estimation and clustering models for cases the business rules do not cover."""
