"""Readers and writers: stored tables, stored API pages, stored HTML pages, outlines, grids."""
