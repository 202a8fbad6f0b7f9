"""Sketch-based approximations for metrics whose exact computation would shuffle too much data."""
