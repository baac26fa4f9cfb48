"""Tests for reelrank."""
