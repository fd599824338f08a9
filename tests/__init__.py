"""Tests for the lendmark package."""
