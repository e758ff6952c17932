"""Transformations for each layer, expressed as lazy DataFrame plans with no I/O."""
