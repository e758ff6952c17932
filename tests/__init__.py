"""Tests for registry_lake."""
