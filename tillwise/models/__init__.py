"""Fitted models, similarity search and graph analysis over members, merchants and shops."""
