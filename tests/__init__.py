"""Test suite for oddsmith."""
