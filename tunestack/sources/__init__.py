"""Readers for landed API responses and the versioned warehouse layout."""
