"""Readers and loaders that turn raw landed feeds into typed tables."""
