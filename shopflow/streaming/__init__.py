"""Streaming forms of the stock decrement, view and search jobs."""
