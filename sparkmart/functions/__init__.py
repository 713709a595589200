"""Reusable column expressions shared across models."""
