"""Tests for the corpus preparation operators. All texts, URLs and credentials in them are synthetic."""
