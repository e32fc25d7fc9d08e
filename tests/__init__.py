"""Test suite for poolsight."""
