"""Tests for scoreloom."""
