"""Readers and writers for declared tables, messages, documents and the ledger."""
