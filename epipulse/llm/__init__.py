"""Corpus preparation: language, copies, benchmark leaks, secrets, token totals, mixing and sharding of documents."""
