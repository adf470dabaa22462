"""Tests for the text operators. All texts, URLs and labels they generate are synthetic."""
