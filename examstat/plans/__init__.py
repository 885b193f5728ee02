"""The model build, integrity checks and queries, as DataFrame plans."""
