"""Readers for shop tables and seller uploads, and idempotent writers for job output."""
