"""Graphs derived from the log: products linked by click transitions and accounts linked by shared sessions."""
