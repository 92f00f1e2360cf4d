"""Dataset-agnostic DataFrame operations, parameterized by column name."""
