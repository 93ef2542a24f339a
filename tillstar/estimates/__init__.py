"""Sketch-based approximations of the exact reports, trading a small error for much lower compute cost."""
