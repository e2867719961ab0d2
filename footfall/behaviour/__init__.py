"""Behavioural reports over the full action log: session engagement, retention, search and sales."""
