"""Tests for the corpus operators. All test texts, pages and URLs are synthetic."""
