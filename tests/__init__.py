"""Tests for the deskflow library."""
