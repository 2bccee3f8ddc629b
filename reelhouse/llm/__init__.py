"""Preparation of text, web and vector data for training language models."""
