"""Readers for the feed tables and the lake's own datasets."""
