"""Declarative run configuration: dataset preparation recipes and the registry of model plans."""
