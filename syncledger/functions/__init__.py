"""The log grammar as regular expressions, and column expressions shared by the operators."""
