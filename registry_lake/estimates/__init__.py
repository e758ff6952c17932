"""Sketch-based approximations for queries whose exact result would require a full-table shuffle."""
