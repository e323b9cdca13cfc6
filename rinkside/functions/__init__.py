"""Scalar column functions and ranking helpers shared by the operators."""
