"""Preparation of training text: de-duplication, scoring, filtering, mixing and packed output."""
