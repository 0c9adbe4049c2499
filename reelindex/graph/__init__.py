"""Iterative algorithms on the graph of links between documents and their members."""
