"""Tests for spanledger."""
