"""Estimators and their fitted models. A model adds a ``prediction`` column to any DataFrame with its features."""
